"""Mix sources to target weights, by budgeting tokens down a domain, language and source tree.

Each node shares its budget among its children by weight. A child that cannot supply its share gives
all it has, and its siblings make up the shortage; only what they cannot make up falls to their
parent's siblings. A leaf then reads its documents in epochs, each in a seeded order, and takes
the prefix of that stream that covers its budget.

Texts are never shuffled. Only token counts are ranked, to find where each leaf's prefix ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spreading import with_exclusive_prefix_sum
from tillroll.llm.texts import WORD_PATTERN
from tillroll.storage import materialize

# As a language or source, this stands for all that the recipe does not name, and for null.
OTHER = "*"

Leaf = tuple[str, str, str]


@dataclass(frozen=True)
class Domain:
    """A domain's weight, and the weights of its languages and, within each, of its sources.

    Only ratios between siblings matter. What has weight 0, or no weight, is never selected.
    """

    weight: float
    languages: Mapping[str, float]
    sources: Mapping[str, float]

    def __post_init__(self) -> None:
        weights = [self.weight, *self.languages.values(), *self.sources.values()]
        if not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("Weights must be finite and not negative")


def allocate_budget(
    budget: int, weights: Sequence[float], capacities: Sequence[int]
) -> list[int]:
    """Whole shares in proportion to the positive weights, but none above its capacity."""
    exact = [Fraction(0)] * len(weights)
    left = Fraction(budget)
    weights = list(map(Fraction, weights))
    open_weight = sum(weights)
    for child in sorted(
        range(len(weights)), key=lambda child: capacities[child] / weights[child]
    ):
        exact[child] = min(capacities[child], left * weights[child] / open_weight)
        left = left - exact[child]
        open_weight = open_weight - weights[child]
    shares = list(map(math.floor, exact))
    by_remainder = sorted(
        range(len(shares)), key=lambda child: shares[child] - exact[child]
    )
    for child in by_remainder[: int(sum(exact)) - sum(shares)]:
        shares[child] += 1
    return shares


def allocate_leaf_budgets(
    recipe: Mapping[str, Domain], capacities: Mapping[Leaf, int], total: int
) -> dict[Leaf, int]:
    """The tokens that each leaf gives. They add up to ``total``, unless the whole tree runs out."""

    def children(path: tuple) -> dict[tuple, float]:
        if path:
            weights = (
                recipe[path[0]].sources if len(path) == 2 else recipe[path[0]].languages
            )
        else:
            weights = {name: domain.weight for name, domain in recipe.items()}
        return {(*path, name): weight for name, weight in weights.items() if weight > 0}

    def capacity(path: tuple) -> int:
        return (
            capacities.get(path, 0)
            if len(path) == 3
            else sum(map(capacity, children(path)))
        )

    def spread(path: tuple, budget: int) -> Iterator[tuple[Leaf, int]]:
        if len(path) == 3:
            yield path, budget
            return
        below = children(path)
        shares = allocate_budget(
            budget, list(below.values()), list(map(capacity, below))
        )
        for child, share in zip(below, shares):
            yield from spread(child, share)

    return dict(spread((), total))


def _lookup(table: Mapping[str, object], key: Column, value_type: str) -> Column:
    keys = F.lit(list(table)).cast("array<string>")
    values = F.lit(list(table.values())).cast(f"array<{value_type}>")
    return F.try_element_at(F.map_from_arrays(keys, values), key)


def _leaf_name(recipe: Mapping[str, Domain]) -> Column:
    """``domain/language/source`` for each row, or null if no domain takes its source."""
    homes = {
        source: name for name, domain in recipe.items() for source in domain.sources
    }
    if len(homes) < sum(len(domain.sources) for domain in recipe.values()):
        raise ValueError("A source belongs to one domain only")
    lang, source = F.col("lang").cast("string"), F.col("source").cast("string")
    source = F.when(source.isin(list(homes)), source).otherwise(OTHER)
    stem = F.concat(_lookup(homes, source, "string"), F.lit("/"))
    named = [
        f"{name}/{own}" for name, domain in recipe.items() for own in domain.languages
    ]
    lang = F.when(F.concat(stem, lang).isin(named), lang).otherwise(OTHER)
    return F.concat(stem, lang, F.lit("/"), source)


def mix_corpus(
    docs: DataFrame,
    recipe: Mapping[str, Domain],
    total_tokens: int | None = None,
    *,
    max_epochs: float = 2.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """One row per selected document and epoch, with ``leaf``, ``n_tokens``, ``epoch`` and ``draw``.

    A leaf's stream is ordered by ``epoch`` (from 0) and ``draw``, and it holds ``max_epochs`` times
    the leaf's tokens. Documents stay whole, so a leaf exceeds its budget by less than its last one.
    ``total_tokens`` defaults to what the leaves hold, and ``tokens`` to the words of ``text``.

    Documents without tokens, such as null and empty ones, are never selected. Rows with the same
    ``doc_id`` and ``text`` each count, and are drawn together. The recipe bounds what is collected.
    """
    leaves = {
        f"{name}/{language}/{source}": (name, language, source)
        for name, domain in recipe.items()
        for language in domain.languages
        for source in domain.sources
    }
    tokens = F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    placed = docs.withColumns(
        {"leaf": _leaf_name(recipe), "n_tokens": tokens.cast("long")}
    )
    leaf = F.col("leaf")
    identity = F.xxhash64("doc_id", "text")
    sizes = materialize(
        placed.select("leaf", "n_tokens", identity.alias("identity")), "doc-sizes"
    )
    sizes = sizes.filter(leaf.isin(list(leaves)) & (F.col("n_tokens") > 0))

    held = dict(sizes.groupBy("leaf").sum("n_tokens").collect())
    capacities = {
        leaves[name]: int(size * Fraction(max_epochs)) for name, size in held.items()
    }
    total = sum(held.values()) if total_tokens is None else total_tokens
    budgets = allocate_leaf_budgets(recipe, capacities, total)
    parts = {
        name: divmod(budgets.get(leaves[name], 0), size) for name, size in held.items()
    }
    whole_epochs = _lookup({name: part[0] for name, part in parts.items()}, leaf, "int")
    rest = _lookup({name: part[1] for name, part in parts.items()}, leaf, "long")

    def draw(epoch: Column | str, document: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), epoch, document)

    last_epoch = sizes.select(
        "leaf", "n_tokens", draw(whole_epochs, "identity").alias("draw")
    )
    ranked = with_exclusive_prefix_sum(
        last_epoch, "before", "n_tokens", ["draw"], ["leaf"]
    )
    last_draws = dict(
        ranked.filter(F.col("before") < rest).groupBy("leaf").max("draw").collect()
    )

    once_more = draw(whole_epochs, identity) <= _lookup(last_draws, leaf, "long")
    times = F.when(
        F.col("n_tokens") > 0, whole_epochs + F.when(once_more, 1).otherwise(0)
    )
    epochs = F.slice(F.sequence(F.lit(0), whole_epochs), 1, times)
    return placed.withColumn("epoch", F.explode(epochs)).withColumn(
        "draw", draw("epoch", identity)
    )
