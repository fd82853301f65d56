"""Near-duplicate detection with SimHash (Charikar, STOC 2002).

Each bit of a fingerprint is the majority vote of that bit over the hashes of a text's shingles, so
similar texts differ in few bits. :mod:`tillroll.llm.pigeonhole` finds all such pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.pigeonhole import hamming_components
from tillroll.llm.texts import (
    WordBuffer,
    as_text,
    parent_indices,
    concat_ranges,
    sliced_udf,
    to_utf8_buffers,
)
from tillroll.operators.frames import top_per_group
from tillroll.operators.places import split_by_key
from tillroll.storage import materialize

SEED = 42

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordBuffer(*to_utf8_buffers(pc.ascii_lower(texts)))
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    first_word = concat_ranges(words.bounds[:-1], shingle_counts)
    text_idx = parent_indices(shingle_counts)
    ends = (
        words.offsets[
            np.minimum(first_word + shingle_words, words.bounds[text_idx + 1])
        ]
        - 1
    )
    data = words.data.tobytes()
    spans = zip(memoryview(words.offsets[first_word]), memoryview(ends))
    hashes = np.fromiter(
        (xxh64_intdigest(data[a:b], SEED) for a, b in spans), "<u8", len(ends)
    )
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the SimHash fingerprint of the full text as a signed 64-bit integer.

    Shingles are word n-grams, ASCII-lowercased, joined by spaces and hashed with XXH64. Repeated
    shingles count each time, and a tied bit is 0. A text with fewer than ``shingle_words`` words
    is a single shingle; a null or blank text returns 0.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return sliced_udf(lambda: fingerprint_fn, "long")(as_text(text))


def _assign_components(
    docs: DataFrame, key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and connected component ``root``."""
    fingerprints = docs.select(key, simhash("text", shingle_words).alias("fingerprint"))
    fingerprints = materialize(fingerprints, "fingerprints")
    roots = hamming_components(fingerprints, max_distance).withColumnRenamed(
        "node", "fingerprint"
    )
    members = fingerprints.join(materialize(roots, "roots"), "fingerprint", "left")
    return materialize(
        members.withColumn("root", F.coalesce("root", "fingerprint")), "members"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. Null and blank texts are linked like any other, and duplicate rows are
    preserved. Rows with a null id are included; ``component_id`` is null only if every id in the
    group is null.
    """
    members = _assign_components(docs, F.col("doc_id"), shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labeled_df = members.join(materialize(component_ids, "groups"), "root")
    return labeled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all columns, choosing the smallest id.

    Null ids sort last, and ties are broken by a digest of the text. Unrelated texts that share an
    id belong to different groups, so all are kept. Most retained texts are not shuffled,
    regardless of how many rows are dropped.
    """
    digest = F.unhex(F.md5(F.col("text").cast("string"))).alias("digest")
    key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", digest).alias("key")
    members = _assign_components(docs, key, shingle_words, max_distance)
    groups = members.groupBy("root").agg(
        F.min("key").alias("first"), F.count("*").alias("size")
    )
    candidate_keys = (
        members.join(materialize(groups.filter("size > 1"), "groups"), "root")
        .groupBy("key", F.expr("key = first AS stays"))
        .count()
    )
    duplicate_keys = materialize(
        candidate_keys.filter("NOT stays OR count > 1"), "surplus"
    )
    tied_keys = materialize(duplicate_keys.filter("stays"), "repeated-firsts")

    keyed_df = docs.select(key, F.struct("*").alias("doc"))
    tied_df, _ = split_by_key(keyed_df, tied_keys, ["key"])
    _, unique_df = split_by_key(keyed_df, duplicate_keys, ["key"])
    deduplicated_df = top_per_group(
        tied_df, ["key"], [F.col("doc").cast("string")], 1
    ).drop("rank")
    return unique_df.union(deduplicated_df).select("doc.*")
