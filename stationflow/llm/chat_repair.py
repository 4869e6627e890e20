"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn and then pairs of a user and an assistant
turn. The cheapest edits that lead there are found by weighted interval parsing: a grammar
in Chomsky normal form has a symbol for each pair of states before and after a span of
turns, and the cell of a span holds the cheapest edits for each symbol. Cells are joined
bottom-up, spans of twice the length each time. A symbol exists for every state in the
middle, so one place to divide a span is as good as any other.

Only one letter a turn, the size of the list of edits itself, is ever gathered for a
conversation; texts are streamed past the edits in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOT_BLANK = r"[^\x20\x09-\x0D]"
CUT_OFF = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF_COST = 5

# What a sound conversation may do next: the state before, a turn's role by its initial, the
# state after. It starts in "start" and may end there or after an assistant turn.
NEXT = {("start", "s"): "opened", ("start", "u"): "asked", ("opened", "u"): "asked", ("asked", "a"): "answered", ("answered", "u"): "asked"}
ORDER = ("conv", "at", "role", "opening", "hash")
STATES = ("start", "opened", "asked", "answered")
Cell = dict[tuple[str, str], tuple[int, str]]


def _keep_least(cell: Cell, symbol: tuple[str, str], edits: tuple[int, str]) -> None:
    if symbol not in cell or edits < cell[symbol]:
        cell[symbol] = edits


def joined_spans(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    both: Cell = {}
    for (before, middle), (cost, edits) in left.items():
        for after in STATES:
            if (middle, after) in right:
                more, rest = right[middle, after]
                _keep_least(both, (before, after), (cost + more, edits + rest))
    return both


def _insertions() -> Cell:
    """Any number of turns added where there were none."""
    closure: Cell = {(s, s): (0, "") for s in STATES}
    step = closure | {(a, b): (COSTS[INSERT], INSERT) for (a, role), b in NEXT.items() if role != "s"}
    for _ in STATES:
        closure = joined_spans(closure, step)
    return closure


INSERTIONS = _insertions()


def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of one turn and of turns inserted before it."""
    cell: Cell = {(s, s): (COSTS[DELETE], DELETE) for s in STATES}
    if fault not in "bd":
        extra = CUT_OFF_COST if fault == "t" else 0
        for (before, role), after in NEXT.items():
            if role == initial:
                _keep_least(cell, (before, after), (COSTS[KEEP] + extra, KEEP))
            if role != "s":
                _keep_least(cell, (before, after), (COSTS[REROLE] + extra, REROLE))
    return joined_spans(INSERTIONS, cell)


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """The cost and letters of the cheapest edits, the alphabetically first of equally cheap ones.

    Both strings hold a character a turn: the initial of its role, and ``b`` (blank), ``d``
    (repeats an earlier turn), ``t`` (cut off) or a dot. Letters are K (keep), R (other role),
    D (delete) and I (an empty turn inserted), in the order of the turns.
    """
    cells = {}
    level = [cells.setdefault(t, turn_cell(*t)) if t not in cells else cells[t] for t in zip(initials, faults)]
    while len(level) > 1:
        level = [joined_spans(*level[k:k + 2]) if k + 1 < len(level) else level[k] for k in range(0, len(level), 2)]
    whole = joined_spans(level[0], INSERTIONS) if level else INSERTIONS
    return min(whole["start", "start"], whole.get(("start", "answered"), (float("inf"), "")))


def _ordered_turns(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns used here, nulls as single spaces, with what orders turns: number (null first), role, text.

    A text is told by its first characters and its hash, so that turns can be put in order without it.
    """
    text = F.coalesce(F.col(text), F.lit(" "))
    return turns.select(F.col(conv).alias("conv"), F.coalesce(F.col(turn).cast("long"), F.lit(-(1 << 63))).alias("at"),
                        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.substring(text, 1, 32).alias("opening"), F.xxhash64(text).alias("hash"), text.alias("text"))


def conversation_edits(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation, one row each.

    ``gaps`` counts the numbers missing between the first and last turn. A turn's first fault
    counts: ``blank``, ``duplicate`` (role and text stood earlier) or ``truncated`` (its last
    character that isn't white space is none of ``.!?``). ``illegal`` counts neighbours that
    may not follow each other. ``cost`` and ``audit`` are the edits as in ``cheapest_edits``.

    Turns are taken by number, null first, then by role and text (its first 32 characters, then
    its hash); rows that are equal follow each other. A null role or text reads as a single space. An empty table gives none.
    """
    rows = _ordered_turns(turns, conv, turn, role, text)
    fault = F.when(~F.col("text").rlike(NOT_BLANK), "b").when(F.col("text").rlike(CUT_OFF), "t").otherwise(".")
    # Equal rows as one, so that no number of copies meets in one task.
    lines = rows.withColumn("fault", fault).groupBy(*ORDER).agg(F.first("fault").alias("fault"), F.count("*").alias("n"))
    earliest = lines.groupBy("conv", "role", "hash").agg(F.min("at").alias("first"))
    lines = lines.join(earliest.withColumnRenamed("conv", "c").withColumnRenamed("role", "r").withColumnRenamed("hash", "h"),
                       F.col("conv").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("hash") == F.col("h")))
    lines = lines.select(*ORDER, "n", F.when((F.col("at") > F.col("first")) & (F.col("fault") != "b"), "d").otherwise(F.col("fault")).alias("fault"))

    # Turns in order over all partitions. A conversation that lies in several has a run in each.
    conv_type = turns.schema[conv].dataType
    run = T.StructType([T.StructField("conv", conv_type), T.StructField("run", T.IntegerType()), T.StructField("initials", T.StringType()),
                        T.StructField("faults", T.StringType()), T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
                        T.StructField("gaps", T.LongType())])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, open_run, schema = TaskContext.get().partitionId(), None, None

        def closed(r: list) -> tuple:
            return r[0], number, "".join(r[1]), "".join(r[2]), r[3], r[4], r[5]

        def batch_of(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)

        for batch in batches:
            schema = pa.schema([("conv", batch.schema.field("conv").type), ("run", pa.int32()), ("initials", pa.string()),
                                ("faults", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("gaps", pa.int64())])
            done = []
            for name, at, role, n, fault in zip(*(batch.column(c).to_pylist() for c in ("conv", "at", "role", "n", "fault"))):
                at = None if at == -(1 << 63) else at
                if open_run is None or open_run[0] != name:
                    if open_run is not None:
                        done.append(closed(open_run))
                    open_run = [name, [], [], at, at, 0]
                open_run[1].append((role[:1] or " ") * n)
                open_run[2].append(fault + ("b" if fault == "b" else "d") * (n - 1))
                if open_run[4] is None:
                    open_run[3] = at
                elif at > open_run[4] + 1:
                    open_run[5] = min(open_run[5] + at - open_run[4] - 1, (1 << 63) - 1)
                open_run[4] = at
            if done:
                yield batch_of(done)
        if open_run is not None:
            yield batch_of([closed(open_run)])

    found = lines.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).select("conv", "at", "role", "n", "fault").mapInArrow(runs, run)
    whole = found.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("run", "initials", "faults", "first", "last", "gaps"))).alias("runs"))

    @F.pandas_udf("gaps long, illegal long, cost long, audit string")
    def parsed(all_runs: pd.Series) -> pd.DataFrame:
        known, result = {}, []
        for one in all_runs:
            initials, faults = ("".join(r[k] for r in one) for k in ("initials", "faults"))
            if (initials, faults) not in known:
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                known[initials, faults] = (illegal, *cheapest_edits(initials, faults))
            numbered = [r for r in one if r["last"] is not None]
            between = sum(max(0, b["first"] - a["last"] - 1) for a, b in zip(numbered, numbered[1:]))
            result.append((sum(r["gaps"] for r in one) + between, *known[initials, faults]))
        return pd.DataFrame(result, columns=["gaps", "illegal", "cost", "audit"])

    def count_of(letter: str) -> Column:
        return F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + F.length(r["faults"]) - F.length(F.replace(r["faults"], F.lit(letter), F.lit(""))))

    return whole.select("conv", count_of("b").alias("blank"), count_of("d").alias("duplicate"), count_of("t").alias("truncated"), parsed("runs").alias("p")).select(
        F.col("conv").alias(conv), "p.gaps", "blank", "duplicate", "truncated", "p.illegal", "p.cost", "p.audit")


def repaired_turns(turns: DataFrame, edits: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The conversations after the ``edits`` that ``conversation_edits`` found for the same rows.

    Returns ``conv``, ``position`` (from 0), ``role``, ``text`` and ``edit`` (K, R or I).
    The turns of a conversation follow each other, in order, within one partition.
    """
    schema = T.StructType([T.StructField(conv, turns.schema[conv].dataType), T.StructField("position", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType()), T.StructField("edit", T.StringType())])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, audit, at, state, position = None, "", 0, "start", 0
        for batch in batches:
            done = []

            def write(edit: str, role: str, text: str) -> None:
                nonlocal state, position
                if edit != KEEP:
                    role = "assistant" if state == "asked" else "user"
                state = NEXT[state, role[:1]]
                done.append((name, position, role, text, edit))
                position += 1

            def insert() -> None:
                nonlocal at
                while audit[at:at + 1] == INSERT:
                    write(INSERT, "", "")
                    at += 1

            for one, plan, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "audit", "role", "text"))):
                if plan is not None:  # stands before the turns of its conversation
                    name, audit, at, state, position = one, plan, 0, "start", 0
                else:
                    if audit[at] != DELETE:
                        write(audit[at], role, text)
                    at += 1
                insert()
            if done:
                types = [batch.schema.field("conv").type, pa.int64(), pa.string(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], schema.names)

    rows = _ordered_turns(turns, conv, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    plans = edits.select(F.col(conv).alias("conv"), "audit")
    both = rows.unionByName(plans, allowMissingColumns=True).withColumn("row", F.col("audit").isNull())
    return both.repartition("conv").sortWithinPartitions("conv", "row", *ORDER[1:]).select(
        "conv", "audit", "role", "text").mapInArrow(edited, schema)


def conversation_hashes(repaired: DataFrame, conv: str = "conv_id") -> DataFrame:
    """SHA-256 of the ``role:text`` lines of every conversation, as ``repaired_turns`` returns them."""
    schema = T.StructType([repaired.schema[conv], T.StructField("repaired_sha256", T.StringType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.schema.field(0).type
            for one, position, role, text in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if position == 0:
                    if digest is not None:
                        done.append((name, digest.hexdigest()))
                    name, digest = one, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (kind, pa.string()))], schema.names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([name], kind), pa.array([digest.hexdigest()])], schema.names)

    return repaired.mapInArrow(hashed, schema)
