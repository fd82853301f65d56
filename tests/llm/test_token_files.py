"""Test token stores against the tokenizers library, and Elias-Fano coding against plain arrays."""

import io
import json
import math
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.elias_fano import EliasFano
from tillroll.llm.token_files import DocumentEncoder, read_tokens, write_tokens
from tillroll.llm.vocabulary import get_vocabulary_path

TOKENIZER = get_vocabulary_path(queries.WORD_TOKENIZER)


def reference_token_ids(tokenizer_json, texts, end_id=2):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40)), st.integers(1, 90))
@settings(deadline=None)
def test_elias_fano_round_trip(values, copies):
    values = sorted(values * copies)
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    )
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_has_near_optimal_size_and_validates_input():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 100_000))
    encoded = EliasFano.of(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < math.log2(1000) + 2.2
    with pytest.raises(IndexError):
        encoded.take([len(offsets)])
    with pytest.raises(ValueError):
        EliasFano.of([2, 1])


@pytest.mark.parametrize(
    "name, prefix_space",
    [
        (queries.WORD_TOKENIZER, False),
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
def test_per_word_encoding_matches_reference_tokenizer(name, prefix_space):
    config = json.loads(get_vocabulary_path(name).read_text())
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    rng = np.random.default_rng(0)
    parts = [*"  \n\n\t\r.,!'#<|saZ1éßΣİ́ \u0085 　漢🙂", "'re", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choice(parts, 12)) for _ in range(5000)]
    texts += ["".join(map(chr, rng.integers(0x41, 0x460, 2))) for _ in range(20_000)]
    ids, counts = DocumentEncoder(tokenizer_json, 2)(pa.array(texts))
    actual = [tokens.tolist() for tokens in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == reference_token_ids(tokenizer_json, texts)


@pytest.mark.parametrize("end_id, id_type", [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_documents_round_trip_in_id_order(spark, out, end_id, id_type):
    rows = [(None, "no id"), (-(2**63), "least"), *enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, "same"), (50, "same"), (50, "then this"), (2**63 - 1, "greatest")]
    docs_df = with_conflicting_columns(
        table(spark, reversed(rows)), "start", "ids", "shard"
    )
    write_tokens(docs_df, out, TOKENIZER, end_id)
    ids = reference_token_ids(TOKENIZER.read_text(), [text for _, text in rows], end_id)
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (start, row[0], len(tokens), tokens)
        for start, row, tokens in zip(starts, rows, ids)
    ]
    assert (
        collect_sorted_rows(
            read_tokens(spark, out), "start", "doc_id", "n_tokens", "ids"
        )
        == expected
    )
    ids_per_file = [
        np.fromfile(path, id_type) for path in sorted(Path(out).glob("*.ids"))
    ]
    assert len(ids_per_file) > 1 and np.concatenate(ids_per_file).tolist() == sum(
        ids, []
    )
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, out, TOKENIZER, end_id)


def test_empty_corpus_produces_empty_store(spark, out):
    assert write_tokens(make_corpus(spark, []), out, TOKENIZER, 2).isEmpty()
    assert read_tokens(spark, out).isEmpty()


def test_sample_offsets_and_checksums_match_reference(spark, sample_dir):
    docs = sorted(stored(sample_dir), key=lambda doc: doc["doc_id"])
    ids = reference_token_ids(TOKENIZER.read_text(), [doc["text"] for doc in docs])
    assert collect_sorted_rows(queries.token_offsets(spark, sample_dir)) == [
        (doc["doc_id"], start, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for doc, start, tokens in zip(docs, accumulate(map(len, ids), initial=0), ids)
    ]
