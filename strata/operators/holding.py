"""Who held what at the time of an event, without pairing events with histories.

An item (a contract) is held by one party (a provider) for one key (a subject) at a
time, or by nobody. Its versions arrive over time, and the best one so far counts. Each
time the holder changes, one party loses the item and another gains it. The running sum
of gains and losses of a party and key tells how many items it holds at any moment.

Sums run per key, party and month, shifted by the totals of earlier months, so the
history of a busy key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.latest import Order, rank_key


def holder_changes(
    versions: DataFrame, item: str, at: str, order: Order, party: str, key: str, holds: Column
) -> DataFrame:
    """(key, party, at, change): +1 where a party comes to hold an item from that time
    on, -1 where it ceases to. ``order`` picks the best of the versions known so far;
    ``holds`` tells whether a version means that its party holds the item.

    Versions of one time are reduced to the best before the window, so copies of a
    version never meet in one task.
    """
    state = F.struct(rank_key(versions, order).alias("rank"), F.when(holds, F.struct(party, key)).alias("holder"))
    steps = versions.groupBy(item, at).agg(F.min(state).alias("state"))
    by_time = Window.partitionBy(item).orderBy(at)
    best = F.min("state").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    known = steps.select(item, at, best["holder"].alias("new"))
    moved = known.withColumn("old", F.lag("new").over(by_time)).filter(~F.col("new").eqNullSafe(F.col("old")))
    sides = F.array(*(F.struct(F.col(f"{c}.{party}"), F.col(f"{c}.{key}"), F.lit(n).alias("change")) for c, n in (("new", 1), ("old", -1))))
    return moved.select(at, F.inline(sides)).filter(F.col(key).isNotNull() & F.col(party).isNotNull()).select(key, party, at, "change")


def holders_at(events: DataFrame, changes: DataFrame, key: str, party: str, event_at: str, changed_at: str) -> DataFrame:
    """Each event once per party that held an item of its key just before it.

    ``changes`` come from :func:`holder_changes`; its party is added as ``holder``. An
    event is looked up for the parties that ever held an item of its key, so the work
    grows with events times parties, not with events times items.
    """
    month = F.trunc(F.col("ts").cast("date"), "month")
    moves = changes.groupBy(key, F.col(party).alias("holder"), F.col(changed_at).alias("ts")).agg(F.sum("change").alias("change"))
    moves = moves.withColumn("month", month)
    parties = moves.select(key, "holder").distinct()
    whole = F.struct(*events.columns).alias("event")
    probes = events.select(key, F.col(event_at).alias("ts"), whole).join(parties, key).withColumn("month", month)
    totals = moves.groupBy(key, "holder", "month").agg(F.sum("change").alias("change"))
    months = totals.unionByName(probes.select(key, "holder", "month", F.lit(0).cast("long").alias("change")).distinct())
    months = months.groupBy(key, "holder", "month").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy(key, "holder").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    before = months.select(key, "holder", "month", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    # At equal times events come first: only what changed before an event counts.
    both = moves.withColumn("event", F.lit(None).cast(probes.schema["event"].dataType)).unionByName(probes.withColumn("change", F.lit(0).cast("long")))
    running = Window.partitionBy(key, "holder", "month").orderBy("ts", F.col("event").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    held = both.withColumn("held", F.sum("change").over(running)).filter(F.col("event").isNotNull())
    return held.join(before, [key, "holder", "month"]).filter(F.col("held") + F.col("before") > 0).select("event.*", "holder")
