"""Test streaming Viterbi tokenization against sentencepiece and non-streaming references."""

import math
import random
import struct
from itertools import cycle, islice, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    stored,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.sentence_pieces import (
    UNKNOWN_TEXT,
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from tillroll.llm.viterbi import BpeViterbi, UnigramViterbi
from tillroll.llm.vocabulary import get_vocabulary_path

MODEL = get_vocabulary_path(queries.PIECE_MODEL).read_bytes()
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL)
VOCABULARIES = st.dictionaries(
    st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)
).map(lambda pieces: {"a": -5, "b": -5, "c": -5, **pieces})
TEXTS = st.lists(st.sampled_from("aaaabbbc"), max_size=60).map("".join)


@given(VOCABULARIES, TEXTS)
@settings(deadline=None, max_examples=500)
def test_streaming_unigram_finds_highest_scoring_path(scores, text):
    best = [0]
    for end in range(1, len(text) + 1):
        best.append(
            max(best[i] + scores.get(text[i:end], -math.inf) for i in range(end))
        )
    pieces = list(UnigramViterbi(scores).pieces(text))
    assert "".join(pieces) == text and sum(map(scores.get, pieces)) == best[-1]


@given(VOCABULARIES, TEXTS)
@settings(deadline=None, max_examples=1000)
def test_streaming_bpe_matches_greedy_merging(scores, text):
    symbols = list(text)
    while merges := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        _, i = min(merges)
        symbols[i : i + 2] = ["".join(symbols[i : i + 2])]
    assert list(BpeViterbi(scores, remembered_pairs=5).pieces(text)) == symbols


@pytest.mark.parametrize("search", [UnigramViterbi, BpeViterbi])
def test_pieces_are_emitted_incrementally(search):
    characters = islice(cycle("abc"), 3000)
    pieces = search({"a": -3, "b": -3, "c": -3, "ab": -1, "ca": -2}).pieces(characters)
    assert list(islice(pieces, 1000)) == ["ab", "c"] * 500
    assert len(list(characters)) > 1500 - 6


def test_encoder_matches_sentencepiece():
    rng = random.Random(0)
    parts = [*"     \n\r\t.,;)theinorsé漢🙂ﬁ▁-=", "ing", "the", "      "]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(3000)]
    texts += [
        REFERENCE_PROCESSOR.decode(rng.sample(range(259, 32_000), 12))
        for _ in range(3000)
    ]
    texts += [char * size for char in " -=a" for size in range(70)]
    assert PieceEncoder(MODEL, bpe=True)(
        pa.array(texts)
    ).to_pylist() == REFERENCE_PROCESSOR.encode(texts)


def build_model_proto(scores: dict[str, float], kind: int) -> bytes:
    """Serialize a SentencePiece model containing <unk> and the given synthetic pieces."""

    def encode_field(number: int, payload: bytes) -> bytes:
        return bytes([number << 3 | 2, len(payload)]) + payload

    pieces = [encode_field(1, b"<unk>") + b"\x18\x02"]
    pieces += [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", scores[piece])
        for piece in scores
    ]
    specs = encode_field(2, bytes([0x18, kind])) + encode_field(
        3, encode_field(1, b"identity")
    )
    return b"".join(encode_field(1, piece) for piece in pieces) + specs


def test_unigram_model_without_byte_fallback(spark, tmp_path):
    rng = random.Random(1)
    model_path = tmp_path / "unigram.model"
    pieces = [*"▁abé", *("".join(rng.choices("▁aabé", k=2 + n % 4)) for n in range(60))]
    scores = {piece: -rng.randrange(1, 4096) / 256 for piece in pieces}
    model_path.write_bytes(build_model_proto(scores, kind=1))
    reference = SentencePieceProcessor(model_file=str(model_path))
    texts = ["".join(rng.choices("  aaabbé?漢", k=size)) for size in range(200)]
    encoded_df = make_corpus(spark, texts).select(
        "doc_id", encode_pieces("text", model_path).alias("ids")
    )
    assert collect_sorted_rows(
        encoded_df.select("*", decode_pieces("ids", model_path))
    ) == [
        (n, ids, reference.decode(ids)) for n, ids in enumerate(reference.encode(texts))
    ]

    model_path.write_bytes(build_model_proto(scores, kind=3))
    with pytest.raises(ValueError, match="Only unigram and BPE"):
        encode_pieces("text", model_path)


def test_decoder_handles_valid_invalid_and_null_ids():
    rng = random.Random(0)
    id_lists = [[1, *rng.sample(range(261, 32_000), 6), 0, 2] for _ in range(500)]
    id_lists += [[], [1], [258]]
    decoded = PieceDecoder(MODEL)(pa.array([*id_lists, None, [None, -1, 32_000]]))
    assert decoded.to_pylist() == [
        *map(REFERENCE_PROCESSOR.decode, id_lists),
        None,
        UNKNOWN_TEXT * 3,
    ]


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "a▁b"]
    docs_df = with_conflicting_columns(make_corpus(spark, texts), "ids", "decoded")
    encoded_df = queries.with_piece_ids(docs_df.union(docs_df))
    rows = collect_sorted_rows(encoded_df, "doc_id", "ids", "decoded", "round_trip")
    expected = [
        (n, REFERENCE_PROCESSOR.encode(text), text, True)
        for n, text in enumerate(texts[1:-1], 1)
    ]
    space_marker_row = (len(texts) - 1, REFERENCE_PROCESSOR.encode("a b"), "a b", False)
    assert (
        rows[::2] == rows[1::2] == [(0, None, None, True), *expected, space_marker_row]
    )
    assert queries.with_piece_ids(make_corpus(spark, [])).isEmpty()


def test_sample_documents_round_trip(spark, sample_dir):
    docs = stored(sample_dir)
    expected = sorted(
        (doc["doc_id"], REFERENCE_PROCESSOR.encode(doc["text"]), True) for doc in docs
    )
    result_df = queries.piece_round_trip(spark, sample_dir)
    assert collect_sorted_rows(result_df, "doc_id", "ids", "round_trip") == expected
