"""Token ids of a corpus as Arrow stream files of equal-length sequences.

A training loader wants the corpus as one long run of token ids, cut into sequences of one
length, and wants any sequence without reading the others. Each file is an Arrow IPC stream
whose batches hold the same number of rows (the last may hold fewer), and each row is one
sequence:

* ``tokens``: fixed-size list of unsigned ids (16-bit where the vocabulary allows)
* ``real``: fixed-size list of booleans, false on the padding that ends a file
* ``last``: fixed-size list of booleans, true on the end token of each document
* ``doc_ids``: ids of the documents that end in the row, in order

Mapped into memory, a row is a slice of its batch, and its batch follows from its number, so
nothing is copied. Documents follow one another in ascending ``doc_id`` order within and
across files, and may continue over rows but not over files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.bpe import json_encoder, tokenizer_file
from fieldbook.llm.corpus import file_system, new_folder, open_for_writing, read_corpus

SEQUENCE_LENGTH = 2048
ROWS_PER_BATCH = 128
FILE_SCHEMA = "shard int, address string, n_tokens long"
INDEX_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long, address string"


@dataclass(frozen=True)
class TokenFile:
    """One written file: its address and the ids of all files before it."""

    address: str
    start: int
    n_tokens: int


class SequenceWriter:
    """Packs documents into sequences and writes them batch by batch."""

    def __init__(self, sink, length: int, rows_per_batch: int, dtype: str):
        self._length, self._batch_items, self._dtype = length, length * rows_per_batch, dtype
        self._schema = pa.schema({
            "tokens": pa.list_(pa.from_numpy_dtype(dtype), length),
            "real": pa.list_(pa.bool_(), length),
            "last": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(pa.int64()),
        })
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._ids: list[np.ndarray] = []
        self._ends: list[int] = []
        self._docs: list[int | None] = []
        self._held = 0
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._ids.append(ids.astype(self._dtype))
        self._held += len(ids)
        self.n_tokens += len(ids)
        self._ends.append(self._held - 1)
        self._docs.append(doc_id)
        if self._held >= self._batch_items:
            self._write(self._held - self._held % self._batch_items)

    def close(self) -> None:
        if self._held:
            self._write(self._held)
        self._stream.close()

    def _write(self, n_items: int) -> None:
        """Write the first ``n_items`` held ids, padded to whole rows."""
        ids = np.concatenate(self._ids)
        tokens = np.zeros(-(-n_items // self._length) * self._length, self._dtype)
        tokens[:n_items] = ids[:n_items]
        real = np.arange(len(tokens)) < n_items
        ends = np.array(self._ends, dtype=np.int64)
        done = int(np.searchsorted(ends, n_items))
        last = np.zeros(len(tokens), bool)
        last[ends[:done]] = True
        rows = len(tokens) // self._length
        offsets = np.searchsorted(ends[:done], np.arange(rows + 1) * self._length)
        table = pa.Table.from_arrays(
            [
                pa.FixedSizeListArray.from_arrays(pa.array(tokens), self._length),
                pa.FixedSizeListArray.from_arrays(pa.array(real), self._length),
                pa.FixedSizeListArray.from_arrays(pa.array(last), self._length),
                pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(self._docs[:done], pa.int64())
                ),
            ],
            schema=self._schema,
        )
        self._stream.write_table(table, max_chunksize=self._batch_items // self._length)
        self._ids, self._held = [ids[n_items:]], self._held - n_items
        self._ends = (ends[done:] - n_items).tolist()
        self._docs = self._docs[done:]


class SequenceReader:
    """Random access to the sequences of one file on a local or mounted path."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._per_batch = self._batches[0].num_rows if self._batches else 1

    def __len__(self) -> int:
        return sum(batch.num_rows for batch in self._batches)

    def __getitem__(self, row: int) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Ids (a view of the file), ``real`` and ``last`` of sequence ``row``."""
        if not 0 <= row < len(self):
            raise IndexError(row)
        batch, at = self._batches[row // self._per_batch], row % self._per_batch
        tokens, real, last = (batch.column(name)[at].values for name in ("tokens", "real", "last"))
        return tokens.to_numpy(zero_copy_only=True), real, last


def read_documents(stream: pa.ipc.RecordBatchStreamReader) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of each document of an opened file, in order."""
    begun: list[np.ndarray] = []
    for batch in stream:
        tokens, last = (batch.column(n).flatten().to_numpy(zero_copy_only=False) for n in ("tokens", "last"))
        done = 0
        for end, doc_id in zip(np.flatnonzero(last) + 1, batch.column("doc_ids").flatten().to_pylist()):
            yield doc_id, np.concatenate([*begun, tokens[done:end]])
            begun, done = [], end
        begun.append(tokens[done:].copy())


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> list[TokenFile]:
    """Encode ``text`` of ``docs`` and write it to files in ``folder``.

    Each document is followed by ``end_id``. A null text counts as empty; a null ``doc_id``
    sorts first and is kept; rows that repeat a ``doc_id`` are all written, in an order that
    depends on their texts alone. Other columns are ignored. An empty table gives no file.
    The driver receives one row per file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = json_encoder(tokenizer)
        end = np.array([end_id], dtype="<u4")
        writer = None
        for batch in batches:
            encoded = encoder.encode_column(batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                if writer is None:
                    shard = TaskContext.get().partitionId()
                    address, system, path = open_for_writing(folder, f"{shard:06d}.arrows")
                    sink = system.open_output_stream(path)
                    writer = SequenceWriter(sink, length, rows_per_batch, dtype)
                writer.add(doc_id, np.concatenate([ids, end]))
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "address": [address],
                    "n_tokens": [writer.n_tokens],
                }
            )

    dtype = "<u2" if max(len(json_encoder(tokenizer).lengths), end_id) < 2**16 else "<u4"
    order = [F.col("doc_id"), F.xxhash64("text")]
    written = (
        docs.select("doc_id", "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(write, FILE_SCHEMA)
        .collect()
    )
    files, start = [], 0
    for row in sorted(written, key=lambda row: row.shard):
        files.append(TokenFile(row.address, start, row.n_tokens))
        start += row.n_tokens
    return files


def document_index(spark: SparkSession, files: list[TokenFile]) -> DataFrame:
    """One row per document, read back from ``files``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` (checksum of its ids as little-endian
    unsigned 32-bit integers) and the ``address`` of its file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column("id").to_pylist():
                system, path = file_system(files[number].address)
                start, rows = files[number].start, []
                with system.open_input_file(path) as source:
                    for doc_id, ids in read_documents(pa.ipc.open_stream(source)):
                        crc = zlib.crc32(ids.astype("<u4").tobytes())
                        rows.append((doc_id, start, len(ids), crc, files[number].address))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in zip(*rows)],
                    schema=pa.schema([
                        ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64()), ("address", pa.string()),
                    ]),
                )

    count = len(files)
    return spark.range(0, count, 1, max(count, 1)).mapInArrow(read, INDEX_SCHEMA)


def export_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and return their index."""
    files = write_token_files(
        read_corpus(spark, base_dir, "documents"),
        new_folder(spark, "token_files"),
        tokenizer_file("byte_bpe_50k.json"),
        end_id=0,
    )
    return document_index(spark, files)
