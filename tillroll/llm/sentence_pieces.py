"""Encode text to SentencePiece token ids, and decode ids back to text.

The ``sentencepiece`` library supplies the vocabulary and normalisation. Pieces are chosen by the
streaming search in :mod:`tillroll.llm.viterbi`. Text can be split safely between characters that
are never adjacent in any piece, so the resulting segments are cached and encoded once per task.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.texts import (
    as_text,
    to_binary_array,
    sizes_to_offsets,
    get_value_sizes,
    sliced_udf,
    to_utf8_buffers,
)
from tillroll.llm.viterbi import BpeViterbi, UnigramViterbi
from tillroll.llm.vocabulary import SegmentCache

# SentencePiece's whitespace marker, and the decoded form of the unknown token.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

# Field numbers and enum values from the model file's protobuf schema.
_PIECES = 1
_PIECE_TYPE = 3
_USER_DEFINED = 4
_UNUSED = 5
_TRAINER_SPEC = 2
_MODEL_TYPE = 3
_UNIGRAM = 1
_BPE = 2


def _read_protobuf_field(message: bytes, field_number: int) -> list[int | bytes]:
    """Return all values of a field in a serialised protobuf message."""
    stream, values = io.BytesIO(message), []

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field, wire_type = divmod(read_varint(), 8)
        value = (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
        if field == field_number:
            values.append(value)
    return values


def _is_bpe(model: bytes) -> bool:
    """Return True for BPE and False for unigram; raise ValueError for unsupported models.

    The protobuf is parsed directly because the library does not expose the model type.
    """
    (trainer_spec,) = _read_protobuf_field(model, _TRAINER_SPEC)
    (model_type,) = _read_protobuf_field(trainer_spec, _MODEL_TYPE) or [_UNIGRAM]
    pieces = _read_protobuf_field(model, _PIECES)
    piece_types = {
        value for piece in pieces for value in _read_protobuf_field(piece, _PIECE_TYPE)
    }
    if model_type not in (_UNIGRAM, _BPE) or piece_types & {_USER_DEFINED, _UNUSED}:
        raise ValueError(
            "Only unigram and BPE models without user-defined or unused pieces work"
        )
    return model_type == _BPE


class PieceEncoder:
    """Encodes an array of texts as an array of token id lists."""

    def __init__(self, model: bytes, bpe: bool):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._ids = {
            processor.id_to_piece(i).replace(SPACE_MARK, " "): i
            for i in range(len(processor))
            if not (
                processor.is_control(i)
                or processor.is_unknown(i)
                or processor.is_byte(i)
            )
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        scores = {piece: processor.get_score(i) for piece, i in self._ids.items()}
        self._search = BpeViterbi(scores) if bpe else UnigramViterbi(scores)
        self._memo = SegmentCache()
        self._never_joined = np.ones(1 << 16, bool)
        for piece in map(str.encode, self._ids):
            self._never_joined[[a << 8 | b for a, b in zip(piece, piece[1:])]] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalised = [self._model.normalize(text or "") for text in texts.to_pylist()]
        data, offsets = to_utf8_buffers(
            pa.array([text.replace(SPACE_MARK, " ") for text in normalised])
        )
        is_boundary = data & 0xC0 != 0x80
        is_boundary[1:] &= self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        ids, id_offsets = self._memo.ids(data, offsets, is_boundary, self._segment_ids)
        # Without byte fallback, consecutive unknown characters collapse into one unknown id.
        is_unknown = ids == self._model.unk_id()
        duplicate_idx = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, id_offsets
        )
        id_offsets = id_offsets - np.searchsorted(duplicate_idx, id_offsets)
        return pa.ListArray.from_arrays(
            id_offsets, np.delete(ids, duplicate_idx), mask=texts.is_null()
        )

    def _segment_ids(self, segments: list[str]) -> Iterator[list[int]]:
        for segment in segments:
            ids = []
            for piece in self._search.pieces(segment):
                if piece in self._ids:
                    ids.append(self._ids[piece])
                else:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
            yield ids


class PieceDecoder:
    """Decodes an array of token id lists into an array of texts."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        dummy_prefix = (
            SPACE_MARK if processor.normalize("a").startswith(SPACE_MARK) else ""
        )

        def get_surface(piece_id: int, prefix: str) -> bytes:
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                return bytes.fromhex(piece[3:-1])
            if processor.is_unknown(piece_id) or processor.is_control(piece_id):
                return UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
            return piece.removeprefix(prefix).replace(SPACE_MARK, " ").encode()

        self._size = len(processor)
        self._unknown = processor.unk_id()
        # The second half of the lookup table strips the dummy prefix, for a text's first piece.
        surfaces = [
            get_surface(i, prefix)
            for prefix in ("", dummy_prefix)
            for i in range(self._size)
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._visible = get_value_sizes(self._surfaces) > 0

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        id_offsets = sizes_to_offsets(get_value_sizes(id_lists))
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        visible_idx = np.flatnonzero(np.append(self._visible.take(ids), True))
        first_visible_idx = visible_idx[np.searchsorted(visible_idx, id_offsets[:-1])]
        ids[first_visible_idx[first_visible_idx < id_offsets[1:]]] += self._size
        data, offsets = to_utf8_buffers(self._surfaces.take(ids))
        raw_texts = to_binary_array(data, offsets[id_offsets]).to_pylist()
        texts = [raw.decode(errors="replace") for raw in raw_texts]
        return pc.if_else(id_lists.is_null(), None, pa.array(texts, pa.string()))


def encode_pieces(text: Column | str, model_file: str | Path) -> Column:
    """Encode the full text to the same ids as the ``sentencepiece`` library, without BOS or EOS.

    Null text returns null and empty text an empty array. Each row is encoded independently.
    """
    model = Path(model_file).read_bytes()
    return sliced_udf(partial(PieceEncoder, model, _is_bpe(model)), "array<int>")(
        as_text(text)
    )


def decode_pieces(ids: Column | str, model_file: str | Path) -> Column:
    """Decode an array of token ids to text.

    This inverts :func:`encode_pieces`, except that normalisation is not reversed and U+2581 decodes
    to a space. Null input returns null. Control tokens produce no text, null or out-of-range ids
    are treated as unknown, and byte pieces that form invalid UTF-8 decode to U+FFFD.
    """
    decoder_factory = partial(PieceDecoder, Path(model_file).read_bytes())
    ids = F.col(ids) if isinstance(ids, str) else ids
    return sliced_udf(decoder_factory, "string", slice_size=1 << 20)(ids)


def encode_and_decode_pieces(text: Column | str, model_file: str | Path) -> Column:
    """Return a struct of the token ``ids`` and their ``decoded`` text.

    Equivalent to chaining :func:`encode_pieces` and :func:`decode_pieces`, but uses one Python
    worker per task instead of two.
    """
    model = Path(model_file).read_bytes()
    bpe = _is_bpe(model)

    def encode_and_decode(
        encoder: PieceEncoder, decoder: PieceDecoder, texts: pa.Array
    ) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    return sliced_udf(
        lambda: partial(
            encode_and_decode, PieceEncoder(model, bpe), PieceDecoder(model)
        ),
        "ids array<int>, decoded string",
    )(as_text(text))
