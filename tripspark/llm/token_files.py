"""Token ids as Arrow files of equal-length sequences.

Documents are encoded in ascending key order, each one followed by an end id,
and their ids are laid end to end into sequences of one fixed length. A file
(Arrow's random-access file format) holds the columns

- ``input_ids``: fixed-size list, unsigned 16-bit where the vocabulary allows it, else 32-bit;
- ``mask``: fixed-size list of booleans, false on the padding after a file's last id;
- ``documents``: for each sequence the key and the offset of every document that begins in it.

All batches but the last hold the same number of sequences, so sequence ``i`` of
a memory-mapped file is row ``i % rows`` of batch ``i // rows``: no copy and no
search. Each file covers one range of keys; files are written by one task each
and named anew by every attempt, and only those that a finished task reports
are read, so that retried or lost tasks leave nothing wrong behind.
"""

from __future__ import annotations

import functools
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm.common import text_slices
from tripspark.llm.pretokens import WordTable, byte_bpe_table

FILES = "part int, path string, n_sequences bigint, n_ids bigint"


@functools.lru_cache(maxsize=1)
def _words(tokenizer_json: str) -> WordTable:
    return byte_bpe_table(tokenizer_json, limit=1_600_000)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path on it of a local path or of any address that pyarrow knows."""
    if path.startswith("file:"):
        path = "file:///" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class SequenceWriter:
    """Lays documents end to end into the sequences of one file."""

    def __init__(self, path: str, length: int, kind: np.dtype, key_type: pa.DataType, rows: int):
        self.length, self.rows, self.kind = length, rows, kind
        self.schema = pa.schema([
            ("input_ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length)),
            ("documents", pa.list_(pa.struct([("key", key_type), ("offset", pa.int32())])))])
        system, name = _open(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        self.sink = system.open_output_stream(name)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.pending: list[np.ndarray] = []
        self.held = self.n_ids = self.n_sequences = 0
        self.begun: list[tuple[object, int]] = []  # key and offset, counted from the first pending id

    def add(self, key: object, ids: np.ndarray) -> None:
        self.begun.append((key, self.held))
        self.pending.append(ids.astype(self.kind))
        self.held += len(ids)
        self.n_ids += len(ids)
        while self.held >= self.rows * self.length:
            self._write(self.rows, self.rows * self.length)

    def _write(self, rows: int, taken: int) -> None:
        size = rows * self.length
        ids = np.concatenate([*self.pending, np.zeros(size - taken, self.kind)])
        self.pending, self.held = [ids[size:]], self.held - taken
        mask = np.arange(size) < taken
        starts = [(key, at) for key, at in self.begun if at < size]
        self.begun = [(key, at - size) for key, at in self.begun[len(starts):]]
        documents: list[list[dict]] = [[] for _ in range(rows)]
        for key, at in starts:
            documents[at // self.length].append({"key": key, "offset": at % self.length})
        self.file.write_batch(pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(ids[:size]), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.array(documents, self.schema.field("documents").type)], schema=self.schema))
        self.n_sequences += rows

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length), self.held)
        self.file.close()
        self.sink.close()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, *, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", length: int = 2048, rows: int = 64) -> list[tuple]:
    """Write the ids of all texts to ``folder``; one (part, path, n_sequences, n_ids) per file, in key order.

    A null text counts as empty and gives the end id alone. Null keys come
    first; rows that share a key follow each other in the order of their texts.
    What comes back to the caller is one small row per written file.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    from tokenizers import Tokenizer
    kind = np.dtype("uint16" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "uint32")
    shared = spark.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        words, writer, part = _words(shared.value), None, TaskContext.get().partitionId()
        path = f"{folder.rstrip('/')}/part-{part:05d}-{uuid.uuid4().hex[:12]}.arrow"
        end = array("I", [end_id]).tobytes()
        for batch in text_slices(batches, "text"):
            if writer is None:
                writer = SequenceWriter(path, length, kind, batch.column("key").type, rows)
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for key, packed in zip(batch.column("key").to_pylist(), words.encode_texts(texts)):
                writer.add(key, np.frombuffer(packed + end, np.uint32))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path],
                                              "n_sequences": [writer.n_sequences], "n_ids": [writer.n_ids]})

    rows_in_order = (docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
                     .repartitionByRange(F.col("key").asc_nulls_first())
                     .sortWithinPartitions(F.col("key").asc_nulls_first(), F.col("text").asc_nulls_first()))
    return sorted(map(tuple, rows_in_order.mapInArrow(write, FILES).collect()))


def read_token_files(spark: SparkSession, files: list[tuple], *, id_col: str = "doc_id",
                     key_type: str = "bigint") -> DataFrame:
    """Per document of the files: ``id_col``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    ``ids_crc32`` is the unsigned CRC-32 of the ids, its end id included, as
    little-endian unsigned 32-bit integers. Each file is read by one task,
    batch by batch.
    """
    before = np.concatenate([[0], np.cumsum([n for *_, n in files])]).tolist()
    listed = [(path, start) for (_, path, _, _), start in zip(files, before)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(name).to_pylist() for name in ("path", "first"))):
                yield from _documents(path, start)

    if not listed:
        return spark.createDataFrame([], f"`{id_col}` {key_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
    tasks = spark.createDataFrame(listed, "path string, first bigint").repartition(len(listed), "path")
    return (tasks.mapInArrow(read, f"key {key_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
            .withColumnRenamed("key", id_col))


def _documents(path: str, start: int) -> Iterator[pa.RecordBatch]:
    """Digest the documents of one file; ``start`` counts the ids of all files before it."""
    system, name = _open(path)
    names = ["key", "start", "n_tokens", "ids_crc32"]
    with system.open_input_file(name) as source:
        file = pa.ipc.open_file(source)
        key_type = file.schema.field("documents").type.value_type.field("key").type
        types = [key_type, pa.int64(), pa.int64(), pa.int64()]
        last: list | None = None  # the document that the next batch may continue
        for number in range(file.num_record_batches):
            batch = file.get_batch(number)
            sequences = batch.column("input_ids")
            length = sequences.type.list_size
            valid = batch.column("mask").flatten().true_count  # padding comes last
            ids = sequences.flatten().to_numpy()[:valid].astype("<u4")
            lists = batch.column("documents")
            begun = lists.flatten()
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            at = row * length + begun.field("offset").to_numpy(zero_copy_only=False)
            done = []
            stops = [*at.tolist(), valid]
            if last:
                last[2] += stops[0]
                last[3] = zlib.crc32(ids[:stops[0]], last[3])
            for key, first, stop in zip(begun.field("key").to_pylist(), stops, stops[1:]):
                if last:
                    done.append(last)
                last = [key, start + first, stop - first, zlib.crc32(ids[first:stop])]
            start += valid
            if number == file.num_record_batches - 1 and last:
                done.append(last)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
