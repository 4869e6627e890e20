"""Cheapest repairs of conversations against trying all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from pyspark.sql import functions as F

from stationflow.llm import chat_repair


def all_repairs(initials: str, faults: str, insertions: int):
    """Cost and letters of every way to edit the turns, with at most ``insertions`` turns added at each place."""
    def choices(initial, fault):
        cut_off = 5 if fault == "t" else 0
        kept = [] if fault in "bd" else [(cut_off, "K", initial), (1 + cut_off, "R", "u"), (1 + cut_off, "R", "a")]
        return [(2, "D", ""), *kept]

    added = [(5 * n, "I" * n, "".join(p)) for n in range(insertions + 1) for p in product("ua", repeat=n)]
    places = [added]
    for turn in zip(initials, faults):
        places += [choices(*turn), added]
    for picked in product(*places):
        if re.fullmatch("(s?(ua)+)?", "".join(p[2] for p in picked)):
            yield sum(p[0] for p in picked), "".join(p[1] for p in picked)


def test_cheapest_edits_match_trying_all():
    rng = random.Random(1)
    cases = [("", "")] + [("".join(rng.choices("suax", k=n)), "".join(rng.choices("...tbd", k=n))) for n in (1, 2, 3, 3, 4, 4, 4, 4) for _ in range(6)]
    for initials, faults in cases:
        assert chat_repair.cheapest_edits(initials, faults) == min(all_repairs(initials, faults, 2 if len(initials) < 3 else 1)), (initials, faults)


def test_conversations_are_repaired(spark):
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 5, "user", " \t"), (1, 6, "user", "And now?"),
        (1, 7, "user", "Nothing."),
        (2, None, "assistant", "First."), (2, 3, None, None),
        (3, 0, "user", "cut off"), (3, 1, "assistant", "Done." * 200_000),
        (4, 1, "user", ""),
    ]
    # Extra columns named like those of the result.
    rows = spark.createDataFrame([(*t, "x", 1) for t in turns], "conv_id long, turn long, role string, text string, audit string, position long")
    edits = chat_repair.conversation_edits(rows).checkpoint()
    found = {r["conv_id"]: tuple(r)[1:] for r in edits.collect()}
    assert found == {1: (2, 1, 1, 0, 3, 5, "KKKDDKR"), 2: (0, 1, 0, 0, 1, 4, "DD"), 3: (0, 0, 0, 1, 0, 4, "DD"), 4: (0, 1, 0, 0, 0, 2, "D")}
    repaired = chat_repair.repaired_turns(rows, edits)
    lines = [(r["role"], r["text"], r["edit"]) for r in repaired.collect()]
    assert lines == [("system", "Be brief.", "K"), ("user", "Hello.", "K"), ("assistant", "Hi!", "K"), ("user", "And now?", "K"), ("assistant", "Nothing.", "R")]
    text = "system:Be brief.\nuser:Hello.\nassistant:Hi!\nuser:And now?\nassistant:Nothing."
    assert [tuple(r) for r in chat_repair.conversation_hashes(repaired).collect()] == [(1, hashlib.sha256(text.encode()).hexdigest())]
    assert chat_repair.conversation_edits(rows.limit(0)).count() == 0


def test_a_long_conversation_is_read_from_many_partitions(spark):
    n = 3000
    turns = spark.range(n).select(F.lit(1).alias("conv_id"), (2 * F.col("id")).alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                  F.when(F.col("id") % 3 == 0, "ok.").otherwise(F.concat(F.col("id"), F.lit("."))).alias("text")).checkpoint()
    edits = chat_repair.conversation_edits(turns).checkpoint()
    found = edits.first()
    roles = "ua" * (n // 2)
    faults = "".join("d" if k % 3 == 0 and k > 3 else "." for k in range(n))
    assert (found["gaps"], found["duplicate"], found["illegal"]) == (n - 1, faults.count("d"), 0)
    assert (found["cost"], found["audit"]) == chat_repair.cheapest_edits(roles, faults)
    assert chat_repair.repaired_turns(turns, edits).count() == n - found["audit"].count("D") + found["audit"].count("I")
