"""Language identification by cross-parsing (Ziv and Merhav, IEEE Trans. Inf. Theory, 1993).

Training builds an exemplar (reference text) for each language from labelled data, and a suffix
automaton that recognises all its substrings. A document is parsed greedily into the longest phrases
that occur in the exemplar. Encoding a phrase costs about ``log2(exemplar length)`` bits, so the
phrase count times that cost estimates the cross entropy. The lowest-cost language is predicted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import (
    SPACE_BYTE,
    WordBuffer,
    as_text,
    to_padded_matrix,
    sizes_to_offsets,
    sliced_udf,
    to_utf8_buffers,
)
from tillroll.operators.frames import top_per_group
from tillroll.storage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PASSAGE_CHARS = 256
# Texts are split into segments of this many bytes and parsed as a batch. No phrase spans segments.
SEGMENT_BYTES = 512

# This byte never occurs in UTF-8.
_PAD_BYTE = 0xFF
_NORMALISATION_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else SPACE_BYTE for byte in range(256)],
    np.uint8,
)
# Inverse softmax temperature for turning a phrase margin, in standard deviations, into confidence.
_SHARPNESS = 3.0
# A text matches a language if it needs at most this many times the phrases of typical prose in it.
_PHRASE_RATIO = 2
# Clamp the fit threshold so that a tiny exemplar does not accept unknown scripts and a repetitive
# one does not reject ordinary prose.
_MIN_FIT_RANGE = 0.4, 0.7


def has_letter(text: Column | str) -> Column:
    """Check for a letter in any script, which identification requires. Null input gives null."""
    return as_text(text).rlike(r"\p{L}")


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-cased UTF-8 bytes and offsets, collapsing non-letter ASCII runs to one space."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    words = WordBuffer(_NORMALISATION_TABLE.take(data), offsets)
    return words.data, words.offsets[words.bounds]


def build_suffix_automaton(exemplar: bytes) -> np.ndarray:
    """Build the suffix automaton of ``exemplar`` as ``(state, byte, next state)`` edges."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in exemplar:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


@dataclass(frozen=True)
class LanguageModel:
    """A language's label, exemplar length, suffix automaton and minimum fit threshold."""

    name: str
    exemplar_bytes: int
    edges: np.ndarray
    min_fit: float = _MIN_FIT_RANGE[0]

    def phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each segment (column). An unseen byte counts as one."""
        columns, table = self._parser()
        width = table.shape[1]
        state = np.full(segments.shape[1], width * width, np.int32)
        counts = np.zeros(len(state), np.int32)
        for byte in segments:
            state = table.take(state + columns.take(byte))
            counts += state < width * width
        return counts

    def _parser(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte-to-column lookup and a transition table of flat row offsets.

        The first rows are restart states, each meaning that a new phrase began with that column's
        byte. Every missing edge leads to one of them. The automaton's states follow. The root row
        has no edges of its own: it is the initial state and the target of padding bytes.
        """
        sources, labels, targets = self.edges.T
        alphabet = labels[sources == 0]
        width = len(alphabet) + 2
        columns = np.full(256, width - 2, np.int32)
        columns[alphabet], columns[_PAD_BYTE] = np.arange(len(alphabet)), width - 1
        restart_row = np.append(np.arange(width - 1), width).astype(np.int32) * width
        table = np.tile(restart_row, (width + targets.max() + 1, 1))
        non_root = sources > 0
        table[width + sources[non_root], columns[labels[non_root]]] = (
            width + targets[non_root]
        ) * width
        table[columns[alphabet]] = table[width + targets[~non_root]]
        return columns, table


def _calibrate_min_fit(exemplar: np.ndarray) -> float:
    """Estimate the minimum fit threshold, using the exemplar's last eighth as a holdout set."""
    train, holdout = np.split(exemplar, [len(exemplar) * 7 // 8])
    model = LanguageModel("", len(train), build_suffix_automaton(train.tobytes()))
    segments, _ = to_padded_matrix(
        holdout, sizes_to_offsets([len(holdout)]), SEGMENT_BYTES, _PAD_BYTE
    )
    phrases_per_byte = model.phrases(segments.T).sum() / len(holdout)
    return float(np.clip(1 - _PHRASE_RATIO * phrases_per_byte, *_MIN_FIT_RANGE))


def _train_language_model(passages: pa.Table) -> pa.Table:
    exemplar, _ = _normalise_texts(passages.sort_by("rank")["passage"].combine_chunks())
    edges = build_suffix_automaton(exemplar.tobytes()).tobytes()
    fields = {
        "size": [len(exemplar)],
        "edges": [edges],
        "min_fit": [_calibrate_min_fit(exemplar)],
    }
    return pa.table({"lang": passages["lang"][:1], **fields})


def train_language_models(
    labelled_docs: DataFrame, passages: int = 256, seed: int = 0
) -> list[LanguageModel]:
    """Train one model per ``lang`` on a seeded sample of its ``text``.

    Each exemplar holds at most ``passages`` distinct passages of ``PASSAGE_CHARS`` characters,
    sampled from about four times as many documents. This and ``MAX_LANGUAGES`` bound the model
    size. Rows with a null label, or whose text is null or has no letters, are ignored.
    """
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull() & has_letter("text"))
    valid_docs = valid_docs.select(
        "doc_id", as_text("lang").alias("lang"), as_text("text").alias("text")
    )
    valid_docs = valid_docs.withColumn(
        "lot", F.xxhash64(F.lit(seed), "doc_id", "text") / 2.0**64
    )
    sample_cutoff = F.min("lot") + 4 * passages / F.count("*")
    cutoffs = materialize(
        valid_docs.groupBy("lang").agg(sample_cutoff.alias("last_lot")), "languages"
    )
    if cutoffs.count() > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels")
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    candidates = (
        valid_docs.join(F.broadcast(cutoffs), "lang")
        .filter("lot <= last_lot")
        .select("lang", F.explode(chunks).alias("passage"))
        .filter(has_letter("passage"))
        .distinct()
    )
    sort_keys = [F.xxhash64(F.lit(seed), "passage"), "passage"]
    passages_by_lang = top_per_group(candidates, ["lang"], sort_keys, passages).groupBy(
        "lang"
    )
    schema = "lang string, size long, edges binary, min_fit double"
    models = passages_by_lang.applyInArrow(_train_language_model, schema)
    return [
        LanguageModel(
            name, size, np.frombuffer(edges, np.int32).reshape(-1, 3), min_fit
        )
        for name, size, edges, min_fit in sorted(models.collect())
    ]


def count_phrases(
    texts: pa.Array, languages: Sequence[LanguageModel], mixed: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return phrase counts by language (row) and text (column), and the bytes parsed per text.

    ``mixed`` appends a row that uses the best-matching language for each segment.
    """
    data, offsets = _normalise_texts(texts)
    segments, bounds = to_padded_matrix(data, offsets, SEGMENT_BYTES, _PAD_BYTE)
    segments = np.ascontiguousarray(segments.T)
    counts = [language.phrases(segments) for language in languages]
    if mixed:
        counts.append(np.min(counts, 0))
    return np.array(
        [np.diff(sizes_to_offsets(row)[bounds]) for row in counts]
    ), np.diff(offsets)


def _predict_languages(texts: pa.Array, languages: Sequence[LanguageModel]) -> pa.Array:
    counts, sizes = count_phrases(texts, languages, mixed=True)
    phrase_counts = counts[:-1]
    mixed_counts = counts[-1]
    bits_per_phrase = np.log2(
        [[language.exemplar_bytes + 256] for language in languages]
    )
    costs = phrase_counts * bits_per_phrase / bits_per_phrase.mean()
    best_index = costs.argmin(0)
    min_cost = costs.min(0)
    confidence = 1 / np.exp(
        -_SHARPNESS * (costs - min_cost) / np.sqrt(np.maximum(min_cost, 1))
    ).sum(0)
    fit = 1 - phrase_counts[best_index, np.arange(len(best_index))] / np.maximum(
        sizes, 1
    )
    max_phrases = sizes * (
        1 - np.array([language.min_fit for language in languages])[best_index]
    )
    # Allow for the initial phrase and for square-root noise in counts; both matter in short texts.
    is_known = mixed_counts - 1 <= max_phrases + np.sqrt(max_phrases)
    labels = pa.array([language.name for language in languages]).take(best_index)
    return pa.StructArray.from_arrays(
        [labels, confidence * fit, is_known],
        ["lang", "score", "fits"],
        mask=texts.is_null(),
    )


def _language_prediction_column(languages: Sequence[LanguageModel]) -> Column:
    predict_udf = sliced_udf(
        lambda: partial(_predict_languages, languages=languages),
        "lang string, score double, fits boolean",
        slice_size=4 << 20,
    )
    return predict_udf(F.when(has_letter("text"), as_text("text")))


def identify_languages(
    docs: DataFrame, languages: Sequence[LanguageModel]
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, predicted from the full ``text`` alone.

    The score (0 to 1) is the confidence in the best language over the others, times the fraction of
    bytes that extend a match, so an unknown script scores about 0. Ties go to the first language.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if
    ``languages`` is empty. Rows are scored independently, so duplicates get identical results.
    """
    label, score = F.lit(UNDETERMINED), F.lit(0.0)
    if languages:
        prediction = _language_prediction_column(languages)
        label = F.coalesce(prediction["lang"], label)
        score = F.coalesce(prediction["score"], score)
    return docs.withColumns({"lang_pred": label, "lang_score": score})


def filter_known_languages(
    docs: DataFrame, languages: Sequence[LanguageModel]
) -> DataFrame:
    """Keep rows whose ``text`` is in one of ``languages`` (non-empty), and add ``lang_pred``.

    The filter uses only the fit, the fraction of bytes that extend a match. A near tie between two
    languages, or a switch between them, makes the label uncertain but does not drop the row.
    """
    predictions = docs.withColumn("lang_pred", _language_prediction_column(languages))
    return predictions.filter("lang_pred.fits").withColumn(
        "lang_pred", F.col("lang_pred.lang")
    )
