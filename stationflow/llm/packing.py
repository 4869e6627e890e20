"""Packing of documents into fixed-length training sequences with minimum bin slack.

Documents are cut only where they exceed a sequence. For each sequence, the longest piece left
is joined by the fullest combination of the lengths still available, which a bitset
subset-sum search finds. Each task packs what it has tokenized and writes the sequences that
come out exactly full, so their ids are never shuffled. The few pieces that fill none on
their own side are packed over all tasks: how well they fit depends on their lengths alone, so
that plan is made from the count of each length, however large the corpus is.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.llm.tokens import TextEncoder, default_tokenizer_path
from stationflow.session import work_dir
from stationflow.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
# Tokens a task gathers before it packs them, 16 MB.
POOL_TOKENS = 1 << 22
# The subfolder of a folder of sequences that holds them; beside it stand pieces that were packed later.
PACKED = "state=packed"


class Lengths:
    """The lengths of the pieces that are left, with the number of each."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.counts = {n: k for n, k in counts.items() if k > 0}
        self.ordered = sorted(self.counts)
        self.capacity = capacity
        self.mirror = sum(1 << (capacity - n) for n in self.ordered)

    def take(self, length: int, times: int = 1) -> None:
        self.counts[length] -= times
        if not self.counts[length]:
            del self.counts[length]
            self.ordered.pop(bisect_left(self.ordered, length))
            self.mirror ^= 1 << (self.capacity - length)

    def fullest(self, room: int) -> dict[int, int]:
        """How many of each length add up to the largest sum not over ``room``.

        Longer pieces are tried first, since short ones are easier to place later.
        """
        reach, steps, within = 1, [], (1 << (room + 1)) - 1
        completed = self.mirror >> (self.capacity - room)  # bit x: a piece of length room - x is there
        total, chosen = None, {}
        for at in range(bisect_right(self.ordered, room) - 1, -1, -1):
            length = self.ordered[at]
            # A sum of longer pieces that one piece of this length or less completes.
            found = (reach & completed) >> (room - length)
            if found:
                total = room - length + (found & -found).bit_length() - 1
                chosen[room - total] = 1
                break
            steps.append((length, reach))
            for _ in range(min(self.counts[length], room // length)):
                more = (reach | reach << length) & within
                if more == reach:
                    break
                reach = more
        if total is None:
            total = reach.bit_length() - 1
        for length, before in reversed(steps):
            while not before >> total & 1:
                chosen[length] = chosen.get(length, 0) + 1
                total -= length
        return chosen


def full_sequences(pool: dict[int, list], capacity: int) -> tuple[list[list], list]:
    """The pieces of ``pool``, which lists them by length, in exactly full sequences; and those left over."""
    left, full, loose = Lengths({n: len(p) for n, p in pool.items()}, capacity), [], []
    while left.ordered:
        longest = left.ordered[-1]
        left.take(longest)
        chosen, piece = left.fullest(capacity - longest), pool[longest].pop()
        if longest + sum(n * k for n, k in chosen.items()) < capacity:
            loose.append(piece)
            continue
        full.append([piece])
        for length, times in sorted(chosen.items(), reverse=True):
            left.take(length, times)
            full[-1] += [pool[length].pop() for _ in range(times)]
    return full, loose


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows of ranges of their ranks.

    Columns: length, first rank, pieces of that length per sequence, first sequence,
    offset in the sequence. Every sequence holds the longest piece left and the fullest
    combination for the remaining room.
    """
    left = Lengths(counts, capacity)
    used, places, sequence = dict.fromkeys(left.counts, 0), [], 0
    while left.ordered:
        longest, before = left.ordered[-1], dict(left.counts)
        left.take(longest)
        chosen = left.fullest(capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(before[n] // k for n, k in chosen.items()), 0
        for length in sorted(chosen, reverse=True):
            k = chosen[length]
            places.append((length, used[length], k, sequence, offset))
            offset += k * length
            used[length] += k * times
            more = k * times - (length == longest)
            if more:
                left.take(length, more)
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, key: str = "doc_id", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences are gapless from offset 0.

    ``pieces`` is read twice and has to give the same rows each time, as a stored table does.
    """
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A length that very many pieces have is ranked in shares.
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64(key, "piece", "ids"), F.lit(shares)))
    counts = pieces.groupBy("length", "share").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(totals, capacity)
    before = counts.select("length", "share", (F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")).alias("before"))
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "share").orderBy(key, "piece", "ids")))
    ranked = ranked.join(before, ["length", "share"]).withColumn("rank", F.col("before") + F.col("rank") - 1)
    span = max(totals.values(), default=0) + 1

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = plan[np.searchsorted(plan[:, 0] * span + plan[:, 1], length.to_numpy() * span + rank.to_numpy(), "right") - 1]
        nth = rank.to_numpy() - found[:, 1]
        return pd.DataFrame({"sequence_id": found[:, 3] + nth // found[:, 2],
                             "offset": found[:, 4] + nth % found[:, 2] * found[:, 0]})

    kept = [c for c in pieces.columns if c != "share"]
    return ranked.select(*kept, place("length", "rank").alias("p")).select(*kept, "p.sequence_id", "p.offset")


def training_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """``sequence_id``, its ``ids`` (little-endian uint32) and ``pieces``, from pieces packed with their ids.

    ``pieces`` lists ``key``, ``piece``, ``start``, ``length`` and ``offset`` of what the sequence holds.
    """
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", key, "piece", "start", "length", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "")).alias("ids"),
                        F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"))


def _packed_by_task(docs: DataFrame, key: str, text: str, capacity: int, path: str) -> DataFrame:
    """Sequences that single tasks fill (``state`` is packed) and the pieces they leave over (loose), one a row."""
    piece = T.StructType([T.StructField("offset", T.LongType()), T.StructField(key, docs.schema[key].dataType), T.StructField("piece", T.IntegerType()),
                          T.StructField("start", T.LongType()), T.StructField("length", T.LongType())])
    schema = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("ids", T.BinaryType()),
                           T.StructField("pieces", T.ArrayType(piece)), T.StructField("state", T.StringType())])
    separator = np.array([SEPARATOR_ID], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, pool, held, key_type = TextEncoder.of_worker(path), {}, 0, None
        next_id = TaskContext.get().partitionId() << 32

        def rows(sequences: list[list], state: str) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            for first in range(0, len(sequences), 1024):
                some = sequences[first:first + 1024]
                parts = [p for s in some for p in s]
                sizes = np.array([len(p[3]) // 4 for p in parts], np.int64)
                ends = np.cumsum([0, *map(len, some)])
                before = np.cumsum(sizes) - sizes
                offsets = before - np.repeat(before[ends[:-1]], np.diff(ends))
                fields = [pa.array(offsets), pa.array([p[0] for p in parts], key_type), pa.array([p[1] for p in parts], pa.int32()),
                          pa.array([p[2] for p in parts], pa.int64()), pa.array(sizes)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(next_id, next_id + len(some)), pa.int64()), pa.array([b"".join([p[3] for p in s]) for s in some], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, piece.names)),
                    pa.array([state] * len(some))], schema.names)
                next_id += len(some)

        def emptied() -> Iterator[pa.RecordBatch]:
            full, loose = full_sequences(pool, capacity)
            pool.clear()
            yield from rows(full, "packed")
            yield from rows([[p] for p in loose], "loose")

        for batch in batches:
            key_type = batch.schema.field(0).type
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(content.as_py()) + separator
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    pool.setdefault(len(part) // 4, []).append((name, number, at // 4, part))
                held += len(ids) // 4
                if held >= POOL_TOKENS:
                    yield from emptied()
                    held = 0
        yield from emptied()

    return docs.select(key, text).mapInArrow(packed, schema)


def write_sequences(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS,
                    tokenizer_path: str | None = None) -> DataFrame:
    """Pack ``docs`` and store the training sequences as Parquet in ``PACKED`` of the new ``folder``; returns them as stored.

    A separator ends each document, so a null or empty text is one piece of one token. Ids are
    little-endian uint32. Repeated rows are packed as often as they occur; an empty table
    gives no sequences.
    """
    spark, stored = docs.sparkSession, {"compression": "zstd"}
    by_task = _packed_by_task(docs, key, text, capacity, tokenizer_path or default_tokenizer_path())
    by_task.write.options(**stored).partitionBy("state").parquet(folder)
    loose = spark.read.schema(by_task.schema).parquet(folder).where("state = 'loose'").select("ids", F.element_at("pieces", 1).alias("p"))
    joined = training_sequences(place_pieces(loose.select(f"p.{key}", "p.piece", "p.start", "p.length", "ids"), key, capacity), key)
    joined = joined.withColumn("sequence_id", -1 - F.col("sequence_id"))
    joined.write.options(**stored).mode("append").parquet(f"{folder}/{PACKED}")
    return spark.read.schema(joined.schema).parquet(f"{folder}/{PACKED}")


def sequence_pieces(sequences: DataFrame, key: str = "doc_id") -> DataFrame:
    """The place of every piece in ``sequences``, with the checksum of the ids that stand there."""
    def ids(p: Column) -> Column:
        return F.substring("ids", (4 * p["offset"] + 1).cast("int"), (4 * p["length"]).cast("int"))

    pieces = F.transform("pieces", lambda p: p.withField("ids_crc32", F.crc32(ids(p))))
    return sequences.select("sequence_id", F.explode(pieces).alias("p")).select(
        f"p.{key}", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents in sequences of 2048 tokens; returns the place of every piece."""
    return sequence_pieces(write_sequences(read_table(spark, data_dir, "documents"), work_dir(spark, "training_sequences")))
