"""Bursts are the same however their events are cut into parts. The events are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from strata.operators.bursts import merge_bursts

SCHEMA = "application string, first timestamp_ntz, last timestamp_ntz, errors long, containers array<string>"


def test_bursts_do_not_depend_on_parts(spark):
    rng, start = random.Random(3), dt.datetime(2026, 1, 1, 23, 50)
    events = [(rng.choice("aaab"), start + dt.timedelta(seconds=rng.randrange(4000)), rng.choice("xyz")) for _ in range(500)]
    expected = set()
    for application in "ab":
        times = sorted((t, c) for a, t, c in events if a == application)
        burst = [times[0]]
        for t, c in [*times[1:], (dt.datetime.max, "")]:
            if t - burst[-1][0] > dt.timedelta(seconds=10):
                expected.add((application, burst[0][0], burst[-1][0], len(burst), len({x for _, x in burst})))
                burst = []
            burst.append((t, c))
    frame = spark.createDataFrame([(a, t, t, 1, [c]) for a, t, c in events], SCHEMA)
    cut = [merge_bursts(frame.filter(F.xxhash64("first", "containers") % 3 == i), "application", 10) for i in (-2, -1, 0, 1, 2)]
    parts = cut[0]
    for more in cut[1:]:
        parts = parts.unionByName(more)
    for whole in (merge_bursts(frame, "application", 10), merge_bursts(parts, "application", 10)):
        found = whole.select("application", "first", "last", "errors", F.size("containers"))
        assert {tuple(r) for r in found.collect()} == expected and len(expected) > 20
