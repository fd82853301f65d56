"""Token ids as flat binary files, with Elias-Fano coded document boundaries.

A token store is a directory of shards. Sorted by name, the shards hold the documents in ascending
``doc_id`` order:

``<shard>.ids``
    The concatenated token ids of the shard's documents, as little-endian uint16, or uint32 if the
    vocabulary requires it. A training job can memory-map the file directly.
``<shard>.index``
    A header, then two Elias-Fano sequences: the document boundaries and the document ids. A
    boundary takes about ``2 + log2(mean document length)`` bits instead of 64.
``manifest/``
    A Parquet table listing each shard and its global token offset.

Each task attempt writes to a unique file name and Spark commits the manifest last, so orphaned
files from a lost executor are never read. Executors access the directory through ``pyarrow.fs``.
"""

from __future__ import annotations

import io
import os
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.elias_fano import EliasFano
from tillroll.llm.spreading import with_exclusive_prefix_sum
from tillroll.llm.texts import (
    SLICE_BYTES,
    SPACE_BYTE,
    as_text,
    to_binary_array,
    sizes_to_offsets,
    get_value_sizes,
    slice_by_size,
    to_utf8_buffers,
)
from tillroll.llm.vocabulary import SegmentCache
from tillroll.storage import (
    join_path,
    exists,
    materialize,
    qualify_path,
    estimate_num_tasks,
    write_table,
)

_MAGIC = b"TOKIDX01"
# Magic, bytes per token id, null doc_id count (nulls sort first), and the first non-null doc_id.
_HEADER = "<8sBIq"
_DOCUMENTS_PER_READ = 16_384

_BYTES = np.arange(256)
_PRINTABLE = (_BYTES > SPACE_BYTE) & (_BYTES < 0x7F)
_LETTER = (_BYTES | 0x20 >= ord("a")) & (_BYTES | 0x20 <= ord("z"))
_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?*#$%&"))
# C2, E1, E2 and E3 are the only UTF-8 lead bytes that can start multi-byte whitespace.
_NON_SPACE_LEAD_BYTE = _PRINTABLE | (_BYTES > 0xC2) & ~np.isin(
    _BYTES, [0xE1, 0xE2, 0xE3]
)
# Latin and Cyrillic letters, whose normalisation is context-independent.
_PLAIN_LETTERS = [
    c for c in map(chr, [*range(0x180), *range(0x400, 0x460)]) if c.isalpha()
]
_PROBE_TEXT = "It's 12.5% of the cost, e.g. in New York!\nÉtude:  two\n\n spaces.\n"


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points: space-prefixed words, line starts and punctuation."""
    is_boundary = np.zeros(len(data), bool)
    is_non_space = _NON_SPACE_LEAD_BYTE.take(data)
    is_boundary[:-1] = (data[:-1] == SPACE_BYTE) & is_non_space[1:]
    is_boundary[1:] |= _LETTER.take(data[:-1]) & _PUNCTUATION.take(data[1:])
    is_boundary[2:] |= (
        _PRINTABLE.take(data[:-2]) & (data[1:-1] == ord("\n")) & is_non_space[2:]
    )
    return is_boundary


class DocumentEncoder:
    """Encodes documents with a ``tokenizers`` JSON definition and appends ``end_id`` to each.

    Encodings are cached per word when the tokenizer handles words independently. If a probe shows
    that it uses cross-word context or marks the start of a text, whole texts are encoded instead.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._memo = SegmentCache()
        self._spellings = self._letter_spellings()
        self._plain_word = re.compile(
            f" ?[a{''.join(filter(str.isalpha, self._spellings))}]+"
        )
        self._by_word = self._works_by_word()
        self.id_bytes = (
            2 if max(self._tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        data, offsets = to_utf8_buffers(texts)
        if self._by_word:
            ids, id_offsets = self._memo.ids(
                data, offsets, _find_word_boundaries(data), self._word_ids
            )
        else:
            ids, id_offsets = self._memo.ids(
                data, offsets, np.zeros(len(data), bool), self._text_ids
            )
        ids = np.insert(ids.astype(f"<u{self.id_bytes}"), id_offsets[1:], self._end_id)
        return ids, np.diff(id_offsets) + 1

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _text_ids(self, texts: list[str]) -> Iterator[list[int]]:
        return map(self._library_ids, texts)

    def _word_ids(self, segments: list[str]) -> Iterator[list[int]]:
        """Encode segments, passing plain words directly to the model (several times faster)."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = str.maketrans(self._spellings)
        for segment in segments:
            if translation_table and self._plain_word.fullmatch(segment):
                yield [
                    token.id for token in tokenize(segment.translate(translation_table))
                ]
            else:
                yield self._library_ids(segment)

    def _letter_spellings(self) -> dict[str, str]:
        """Map a leading space and each mid-word letter to its normalised, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str | None:
            text = normalizer.normalize_str(text) if normalizer else text
            parts = pre_tokenizer.pre_tokenize_str(text) if pre_tokenizer else []
            return parts[0][0] if len(parts) == 1 else None

        if preprocess("aa") != "aa" or not preprocess(" a"):
            return {}
        probes = {letter: preprocess(f"a{letter}a") for letter in _PLAIN_LETTERS}
        return {" ": preprocess(" a")[:-1]} | {
            letter: word[1:-1] for letter, word in probes.items() if word
        }

    def _works_by_word(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + "".join(
            f"a  {token.content} b.\n" for token in added_tokens
        )
        data, offsets = to_utf8_buffers(pa.array([probe]))
        per_word_ids, _ = SegmentCache().ids(
            data, offsets, _find_word_boundaries(data), self._word_ids
        )
        return per_word_ids.tolist() == self._library_ids(probe)


@dataclass(frozen=True)
class ShardIndex:
    """Index of a shard's document ids and token offsets."""

    id_bytes: int
    anonymous: int
    first_doc_id: int
    boundaries: EliasFano
    doc_id_steps: EliasFano

    @classmethod
    def of(
        cls, doc_ids: pa.ChunkedArray, lengths: np.ndarray, id_bytes: int
    ) -> ShardIndex:
        """Build an index. ``doc_ids`` must be sorted ascending, nulls first."""
        non_null_ids = doc_ids.drop_null().to_numpy()
        first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
        relative_ids = EliasFano.of((non_null_ids - first_doc_id).view(np.uint64))
        return cls(
            id_bytes,
            doc_ids.null_count,
            first_doc_id,
            EliasFano.of(sizes_to_offsets(lengths)),
            relative_ids,
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> ShardIndex:
        """Deserialise the contents of an index file."""
        stream = io.BytesIO(content)
        magic, *header = struct.unpack(_HEADER, stream.read(struct.calcsize(_HEADER)))
        if magic != _MAGIC:
            raise ValueError("Not a token index")
        return cls(*header, EliasFano.read(stream), EliasFano.read(stream))

    def to_bytes(self) -> bytes:
        """Serialise to the index file format."""
        header = struct.pack(
            _HEADER, _MAGIC, self.id_bytes, self.anonymous, self.first_doc_id
        )
        return header + self.boundaries.to_bytes() + self.doc_id_steps.to_bytes()

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def offsets(self, start: int, end: int) -> np.ndarray:
        """Return the token offsets of documents ``[start, end)``, plus the final end offset."""
        return self.boundaries.take(np.arange(start, end + 1)).astype(np.int64)

    def doc_ids(self, start: int, end: int) -> pa.Array:
        """Return the document ids at positions ``[start, end)``."""
        non_null_positions = np.arange(max(start, self.anonymous), end) - self.anonymous
        ids = (
            self.doc_id_steps.take(non_null_positions).view(np.int64)
            + self.first_doc_id
        )
        return pa.concat_arrays(
            [pa.nulls(end - start - len(ids), pa.int64()), pa.array(ids)]
        )


def _write_shard(
    batches: Iterable[pa.RecordBatch], folder_uri: str, encoder: DocumentEncoder
) -> pa.RecordBatch:
    filesystem, folder = FileSystem.from_uri(folder_uri)
    filesystem.create_dir(folder)
    shard = f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}"
    doc_ids, lengths = [], []
    with filesystem.open_output_stream(f"{folder}/{shard}.ids") as stream:
        for batch in batches:
            # Copy the column so the batch's text buffers can be freed.
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            for chunk in slice_by_size(get_value_sizes(batch["text"]), SLICE_BYTES):
                ids, token_counts = encoder(batch["text"][chunk])
                stream.write(ids)
                lengths.append(token_counts)
    lengths = np.concatenate(lengths)
    index = ShardIndex.of(pa.chunked_array(doc_ids), lengths, encoder.id_bytes)
    with filesystem.open_output_stream(f"{folder}/{shard}.index") as stream:
        stream.write(index.to_bytes())
    return pa.record_batch(
        {"shard": [shard], "n_docs": [len(index)], "n_tokens": [lengths.sum()]}
    )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    input_bytes_per_shard: int = 32 << 20,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write a token store and return its manifest.

    Null or empty texts encode to just ``end_id``. Rows with a duplicate ``doc_id`` are all written,
    ordered by text, and null ids sort first. Empty input produces a store with no shards. Raises
    ``FileExistsError`` if ``folder`` already contains a store.
    """
    spark = docs.sparkSession
    if exists(spark, join_path(folder, "manifest", "_SUCCESS")):
        raise FileExistsError(f"{folder} already holds a token store")
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    folder_uri = qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encoder = DocumentEncoder(tokenizer_json, end_id)
            yield _write_shard(chain([first_batch], batches), folder_uri, encoder)

    shards = (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), as_text("text").alias("text")
        )
        .repartitionByRange(estimate_num_tasks(docs, input_bytes_per_shard), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, "shard string, n_docs long, n_tokens long")
    )
    manifest = with_exclusive_prefix_sum(
        materialize(shards, "shards"), "start", "n_tokens", ["shard"]
    )
    return write_table(manifest, folder, "manifest")


def _read_shard(
    folder_uri: str, shard: str, shard_offset: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(folder_uri)
    with filesystem.open_input_stream(f"{folder}/{shard}.index") as stream:
        index = ShardIndex.from_bytes(stream.read())
    with filesystem.open_input_file(f"{folder}/{shard}.ids") as file:
        for start in range(0, len(index), _DOCUMENTS_PER_READ):
            end = min(start + _DOCUMENTS_PER_READ, len(index))
            doc_ids, offsets = index.doc_ids(start, end), index.offsets(start, end)
            for chunk in slice_by_size(np.diff(offsets), SLICE_BYTES):
                chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                relative_offsets = chunk_offsets - chunk_offsets[0]
                content = file.read_at(
                    relative_offsets[-1] * index.id_bytes,
                    chunk_offsets[0] * index.id_bytes,
                )
                ids = np.frombuffer(
                    content, f"<u{index.id_bytes}", relative_offsets[-1]
                ).astype("<i4")
                if packed:
                    ids_column = to_binary_array(ids, 4 * relative_offsets).cast(
                        pa.binary()
                    )
                else:
                    ids_column = pa.ListArray.from_arrays(relative_offsets, ids)
                columns = [
                    doc_ids[chunk],
                    shard_offset + chunk_offsets[:-1],
                    np.diff(chunk_offsets),
                    ids_column,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, folder: str, *, packed: bool = False) -> DataFrame:
    """Read a token store as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. If ``packed`` is true, ``ids`` is a binary
    column of little-endian 32-bit integers instead of an array.
    """
    folder_uri = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _read_shard(folder_uri, row["shard"], row["start"], packed)

    manifest = spark.read.parquet(join_path(folder, "manifest"))
    ids_type = "binary" if packed else "array<int>"
    return manifest.repartitionByRange(max(manifest.count(), 1), "shard").mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )
