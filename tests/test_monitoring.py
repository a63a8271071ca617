import random

from pyspark.sql import functions as F
import pytest

from compare import diff, duck
from strata.operators.holding import holder_changes, holders_at
from strata.plans import monitoring


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_events_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    found = monitoring.portfolio_monitoring_events(spark, tables)
    assert found.count() > 0
    assert diff(found, duck(tables), monitoring.PORTFOLIO_EVENTS_SQL) is None


def test_holders_of_a_busy_key(spark):
    """One subject with most rows, items that change hands, and versions that arrive out
    of order; compared with looking at all versions for every event. The rows are made up."""
    rng = random.Random(7)
    day = lambda n: f"2026-{1 + n // 28:02d}-{1 + n % 28:02d}"
    versions = [(f"i{rng.randrange(30)}", day(rng.randrange(300)), rng.randrange(5), rng.randrange(4), rng.choice("aaaab"), rng.random() < 0.7) for _ in range(400)]
    events = [(n, rng.choice("aaaabc"), day(rng.randrange(300))) for n in range(100)]
    frame = spark.createDataFrame(versions, "item string, at string, revision int, party int, key string, open boolean")
    frame = frame.withColumn("at", F.col("at").cast("timestamp_ntz"))
    asked = spark.createDataFrame(events, "event int, key string, asked string").withColumn("asked", F.col("asked").cast("timestamp_ntz"))
    order = [("revision", "desc"), ("at", "desc"), ("party", "asc"), ("key", "asc"), ("open", "desc")]
    changes = holder_changes(frame, "item", "at", order, "party", "key", F.col("open"))
    found = {(r["event"], r["holder"]) for r in holders_at(asked, changes, "key", "party", "asked", "at").collect()}
    expected = set()
    for event, key, asked_at in events:
        for item in {v[0] for v in versions}:
            known = [v for v in versions if v[0] == item and v[1] < asked_at]
            if known:
                newest = max(v[1] for v in known if v[2] == max(x[2] for x in known))
                best = min((v for v in known if v[2] == max(x[2] for x in known) and v[1] == newest), key=lambda v: (v[3], v[4], not v[5]))
                if best[5] and best[4] == key:
                    expected.add((event, best[3]))
    assert found == expected and len(found) > 50
