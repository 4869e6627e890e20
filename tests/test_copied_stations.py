"""Copied stations against a comparison of all pairs, over made-up readings."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from stationflow.plans.copies import copied_stations

READINGS = "STN string, WBAN int, YEARMODA int, temp double"


def _date(day: int) -> int:
    return int((dt.date(1999, 12, 1) + dt.timedelta(days=day)).strftime("%Y%m%d"))


def test_pairs_match_a_comparison_of_all(spark):
    rng = random.Random(5)
    base = {d: float(rng.randint(-3, 3)) for d in range(400)}
    stations = {("5", None): base, ("5", 3): dict(base), ("41", 3): {d: t for d, t in base.items() if d % 13 == 0}}
    for n, errors in enumerate((2, 3, 4, 5)):
        # Exactly 30 or 40 common days, at and around the limit of one difference in ten.
        for size in (29, 30, 40):
            days = sorted(rng.sample(range(400), size))
            stations[f"{n}x{size}", 7] = {d: base[d] + (i < errors) * 50 for i, d in enumerate(days)}
    stations["other", 1] = {d: float(rng.randint(-3, 3)) for d in base}
    want = set()
    for a, b in itertools.combinations(sorted(stations, key=lambda s: (s[0], s[1] is not None, s[1] or 0)), 2):
        common = stations[a].keys() & stations[b].keys()
        equal = sum(stations[a][d] == stations[b][d] for d in common)
        if len(common) >= 30 and 10 * equal >= 9 * len(common):
            want.add((*a, *b, len(common), equal))
    rows = [(*s, _date(d), t) for s, days in stations.items() for d, t in days.items()]
    assert {tuple(r) for r in copied_stations(spark.createDataFrame(rows, READINGS)).collect()} == want and len(want) > 5
    assert copied_stations(spark.createDataFrame([], READINGS)).count() == 0
