"""Files of token ids from which single documents can be read.

A file is a row of zstandard frames, one a document, followed by a seek table and a footer:

    frame ... frame | table | footer

The table has one entry a document (see ``ENTRY``): its id, where its frame starts, the
frame's length, the number of ids and the CRC-32 of the ids. The footer gives the table's
length, its CRC-32 and the format's mark. Ids are little-endian uint32. Table and footer
are a skippable frame, so ordinary zstandard tools decompress the file too.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.llm.tokens import TextEncoder, default_tokenizer_path
from stationflow.session import work_dir
from stationflow.sources.tables import read_table

END_ID = 2
ENTRY = np.dtype([("has_key", "<u1"), ("key", "<i8"), ("at", "<u8"), ("size", "<u8"), ("n_ids", "<u8"), ("crc32", "<u4")])
SKIPPABLE = "<II"  # magic number of a skippable frame, length of what follows
FOOTER = "<III"  # length and CRC-32 of the table, mark
FOOTER_SIZE = struct.calcsize(FOOTER)
SKIPPABLE_MAGIC, MARK = 0x184D2A5E, 0x314B4F54


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_token_file(path: str, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write ``(key, ids)`` documents in the given order; the numbers of documents and ids."""
    system, name = _open(path)
    compressor, entries, at = zstandard.ZstdCompressor(level=1), [], 0
    with system.open_output_stream(name) as out:
        for key, ids in documents:
            frame = compressor.compress(ids)
            out.write(frame)
            entries.append((key is not None, key or 0, at, len(frame), len(ids) // 4, zlib.crc32(ids)))
            at += len(frame)
        table = np.array(entries, ENTRY).tobytes()
        out.write(struct.pack(SKIPPABLE, SKIPPABLE_MAGIC, len(table) + FOOTER_SIZE) + table)
        out.write(struct.pack(FOOTER, len(table), zlib.crc32(table), MARK))
    return len(entries), sum(e[4] for e in entries)


def read_token_file(path: str, keys: set[int | None] | None = None) -> Iterator[tuple[int | None, bytes]]:
    """``(key, ids)`` of the documents with the given keys (all if None), in file order.

    Only the seek table and the frames of those documents are read. Raises ``ValueError``
    where a checksum or the format doesn't fit.
    """
    system, name = _open(path)
    with system.open_input_file(name) as source:
        size = source.size()
        length, crc, mark = struct.unpack(FOOTER, source.read_at(FOOTER_SIZE, size - FOOTER_SIZE)) if size >= FOOTER_SIZE else (0, 0, 0)
        table = source.read_at(length, size - FOOTER_SIZE - length) if mark == MARK else b""
        if mark != MARK or zlib.crc32(table) != crc:
            raise ValueError(f"{path} is not a complete token file")
        decompressor = zstandard.ZstdDecompressor()
        for has_key, key, at, frame_size, n_ids, ids_crc in np.frombuffer(table, ENTRY).tolist():
            key = key if has_key else None
            if keys is None or key in keys:
                ids = decompressor.decompress(source.read_at(frame_size, at))
                if len(ids) != 4 * n_ids or zlib.crc32(ids) != ids_crc:
                    raise ValueError(f"document {key} in {path} is damaged")
                yield key, ids


def write_token_files(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text",
                      tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and write them below ``folder`` in ascending order of the integer ``key``.

    Returns one row a file: ``part`` (its place in the order), ``path``, ``n_docs``,
    ``n_tokens``. A repeated task writes a new file, and only files of completed tasks are
    returned. Rows without key come first; a null text has just the end id.
    """
    tokenizer = tokenizer_path or default_tokenizer_path()
    end = np.array([END_ID], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of_worker(tokenizer)

        def documents() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                for number, content in zip(batch.column(0), batch.column(1)):
                    yield number.as_py(), encoder.encode(content.as_py()) + end

        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tokens"
        system, name = _open(folder)
        system.create_dir(name, recursive=True)
        n_docs, n_tokens = write_token_file(path, documents())
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    order = [F.col(key).asc_nulls_first(), F.xxhash64(text)]  # the hash parts rows that repeat a key
    ordered = docs.select(F.col(key).cast("long"), text).repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(write, "part int, path string, n_docs long, n_tokens long").checkpoint().where("n_docs > 0")


def stored_documents(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document of the listed files: ``key``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files in their order.
    """
    starts = files.select("part", "path", (F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                keys, numbers = [], []
                for number, ids in read_token_file(path):
                    keys.append(number)
                    numbers.append((start, len(ids) // 4, zlib.crc32(ids)))
                    start += len(ids) // 4
                columns = np.array(numbers, np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *(pa.array(columns[:, k]) for k in range(3))],
                                                 [key, "start", "n_tokens", "ids_crc32"])

    spread = starts.repartitionByRange(max(1, files.count()), "part")
    return spread.mapInArrow(read, f"`{key}` long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files below the checkpoint folder and read them back."""
    return stored_documents(write_token_files(read_table(spark, data_dir, "documents"), work_dir(spark, "token_files")))
