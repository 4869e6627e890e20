"""Unpack fetched tar archives of gzipped text members on the executors.

Tar and gzip have no Spark reader, so these operators run Python's ``tarfile`` and
``gzip`` inside ``mapInArrow`` tasks: each task receives Arrow batches of archive rows
and emits Arrow batches of member rows, never passing archives through the driver.
A bad archive or member becomes a row with an ``error`` message and the rest go on.

Archive cells can be large; bound the rows per input batch with
``spark.sql.execution.arrow.maxBytesPerBatch`` (and enable
``spark.sql.execution.arrow.useLargeVarTypes`` for cells above 2 GiB).
"""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import sys
import tarfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The task functions below are shipped to executors by value, so the workers need
# only the standard library and pyarrow, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Output rows are flushed once their payload passes this many bytes.
_FLUSH_BYTES = 32 * 1024 * 1024


class ArchiveError(Exception):
    """The bytes are not a complete, readable tar archive."""


def _uncompressed(content: bytes) -> bytes:
    """The tar bytes of an archive that may be compressed as a whole."""
    try:
        # A plain tar, even if its first member's name looks like the start of a compressed stream.
        tarfile.TarInfo.frombuf(content[:tarfile.BLOCKSIZE], tarfile.ENCODING, "surrogateescape")
        return content
    except tarfile.HeaderError:
        pass
    for magic, decompress in ((b"\x1f\x8b", gzip.decompress), (b"BZh", bz2.decompress),
                              (b"\xfd7zXZ\0", lzma.decompress)):
        if content.startswith(magic):
            return decompress(content)
    return content


def read_tar_members(content: bytes, suffix: str = ".gz") -> list[tuple[int, str, bytes]]:
    """``(member_no, name, bytes)`` of every member whose name ends in ``suffix``.

    The tar may be plain or compressed with gzip, bzip2 or xz. ``member_no`` is the 1-based
    position among all members, skipped ones included. Raises :class:`ArchiveError` unless
    every member's data is present in full; end-of-archive blocks may be missing.
    """
    out: list[tuple[int, str, bytes]] = []
    try:
        with tarfile.open(fileobj=io.BytesIO(_uncompressed(content)), mode="r:") as tf:
            for no, member in enumerate(tf, start=1):
                if member.isfile() and member.name.endswith(suffix):
                    out.append((no, member.name, tf.extractfile(member).read()))
    except (tarfile.TarError, lzma.LZMAError, zlib.error, EOFError, OSError, ValueError) as exc:
        raise ArchiveError(f"unreadable tar: {exc}") from exc
    return out


def gunzip_text(data: bytes) -> str:
    """Gunzip complete gzip data and decode it as strict UTF-8; raises ValueError otherwise."""
    try:
        raw = gzip.decompress(data)
    except (OSError, EOFError, zlib.error) as exc:
        raise ValueError(f"not gzip data: {exc}") from exc
    try:
        return raw.decode("utf-8", errors="strict")
    except UnicodeDecodeError as exc:
        raise ValueError(f"not UTF-8: {exc}") from exc


MEMBER_FIELDS = [
    T.StructField("member_no", T.IntegerType()),
    T.StructField("member_name", T.StringType()),
]


def _member_batches(batches: Iterator[pa.RecordBatch], keys: list[str], content: str, suffix: str,
                    decode: bool) -> Iterator[pa.RecordBatch]:
    payload_type = pa.string() if decode else pa.binary()
    payload_name = "text" if decode else "content"
    for batch in batches:
        rows: list[tuple[int, int | None, str | None, object, str | None]] = []
        size = 0

        def flush(pending):
            source_rows, nos, names, payloads, errors = zip(*pending)
            cols = {k: batch.column(k).take(pa.array(source_rows, pa.int64())) for k in keys}
            cols["member_no"] = pa.array(nos, pa.int32())
            cols["member_name"] = pa.array(names, pa.string())
            cols[payload_name] = pa.array(payloads, payload_type)
            cols["error"] = pa.array(errors, pa.string())
            return pa.RecordBatch.from_pydict(cols)

        blobs = batch.column(content)
        for row in range(batch.num_rows):
            blob = blobs[row].as_py()
            if blob is None:
                if decode:
                    rows.append((row, None, None, None, "archive fetch returned no content"))
                continue
            try:
                members = read_tar_members(blob, suffix)
            except ArchiveError as exc:
                rows.append((row, None, None, None, str(exc)))
                continue
            for no, name, data in members:
                value, error = data, None
                if decode:
                    try:
                        value = gunzip_text(data)
                    except ValueError as exc:
                        value, error = None, str(exc)
                rows.append((row, no, name, value, error))
                size += len(data)
                if size >= _FLUSH_BYTES:
                    yield flush(rows)
                    rows, size = [], 0
        if rows:
            yield flush(rows)


def _unpack(df: DataFrame, keys: list[str], content: str, suffix: str, decode: bool) -> DataFrame:
    key_fields = [df.schema[k] for k in keys]
    out = T.StructType(
        key_fields + MEMBER_FIELDS
        + [T.StructField("text", T.StringType()) if decode else T.StructField("content", T.BinaryType()),
           T.StructField("error", T.StringType())]
    )
    source = df.select(*keys, content)

    def run(batches):
        return _member_batches(batches, keys, content, suffix, decode)

    return source.mapInArrow(run, out)


def explode_tar_members(archives: DataFrame, keys: list[str], content: str = "content",
                        suffix: str = ".gz") -> DataFrame:
    """One row per ``suffix`` member of each archive, with its bytes exactly.

    An archive that is not a complete readable tar gives one row with NULL member
    fields and an ``error``; rows with NULL content give nothing.
    """
    return _unpack(archives, keys, content, suffix, decode=False)


def gunzip_members(members: DataFrame, content: str = "content") -> DataFrame:
    """Replace member bytes by their gunzipped strict-UTF-8 text; a bad member gets an ``error``."""

    @F.pandas_udf("struct<text:string,error:string>")
    def decode(blobs):
        import pandas as pd

        def one(blob):
            if blob is None:
                return None, None
            try:
                return gunzip_text(bytes(blob)), None
            except ValueError as exc:
                return None, str(exc)

        return pd.DataFrame([one(b) for b in blobs], columns=["text", "error"])

    decoded = members.withColumn("_d", decode(F.col(content)))
    cols = [c for c in members.columns if c not in (content, "error")]
    return decoded.select(*cols, F.col("_d.text").alias("text"), F.col("_d.error").alias("error"))


def unpack_text_members(archives: DataFrame, keys: list[str], content: str = "content",
                        suffix: str = ".gz") -> DataFrame:
    """Tar and gunzip in one pass: one row per ``suffix`` member with its decoded ``text``.

    Fusing the two steps keeps member bytes inside the task that read the archive.
    Archive failures, missing content included, give a row with NULL member fields;
    member failures a row with NULL text; both carry an ``error``.
    """
    return _unpack(archives, keys, content, suffix, decode=True)


def readable_archives(archives: DataFrame, keys: list[str], content: str = "content") -> DataFrame:
    """``keys`` of the archives that are complete, readable tars; no content leaves the tasks."""
    source = archives.select(*keys, content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for row, blob in enumerate(batch.column(content)):
                try:
                    read_tar_members(blob.as_py() or b"")
                    good.append(row)
                except ArchiveError:
                    continue
            yield batch.select(keys).take(pa.array(good, pa.int64()))

    return source.mapInArrow(run, T.StructType([source.schema[k] for k in keys]))
