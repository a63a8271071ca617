"""Point-in-time (as-of) totals without pairing events with history.

Question answered: for each event (e.g. an inquiry at time t about key k),
what is the sum of some measure over the *current version* of every item
(e.g. contract) of key k, as known at time t? The current version of an item
at t is the best row by a given order among its rows reported at or before t.

A naive as-of join pairs every event with every earlier version of every item
of its key. Instead, each item's history is turned into *changes*: whenever
the item's best-so-far version changes, a delta row carries (new - old) of
each measure. A running sum of deltas along time per key then equals the
total over current versions, and events simply read the running sum at their
own time. Both steps are sorted window scans: no pairs are emitted, and work
is linear in events plus versions. The running sum is computed per key and
month and shifted by the totals of earlier months, so a very busy key is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.latest import Order


def _best_struct(order: Order, payload: list[Column]) -> Column:
    """A struct whose maximum is the first row under ``order`` (NULLs last)."""
    parts = []
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        if direction == "desc":
            parts += [c.isNotNull().alias(f"n{i}"), c.alias(f"v{i}")]
        else:
            raise ValueError("asof ordering supports descending columns only")
    return F.struct(*parts, *payload)


def point_in_time_totals(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_ts: str,
    version_ts: str,
    item: str | list[str],
    order: Order,
    measures: dict[str, Column],
) -> DataFrame:
    """Events with, per measure, the sum over items' current versions at the
    event time (versions with ``version_ts <= event_ts`` count).

    ``measures`` maps an output name to a numeric expression over a version
    row (use 0 or NULL to leave a version out). For each measure the output
    also has ``<name>__n``: how many current versions had a non-NULL value,
    so callers can tell an empty sum (NULL) from zero.
    """
    names = list(measures)
    payload = []
    for n, expr in measures.items():
        payload += [expr.alias(n), expr.isNotNull().cast("long").alias(f"{n}__n")]
    best = _best_struct(order, payload)
    items = [item] if isinstance(item, str) else list(item)
    # An item's versions are tracked per key, so a version that names another
    # key never moves totals between keys.
    w_item = Window.partitionBy(key, *items).orderBy(F.col(version_ts), F.col("_seq"))
    hist = (
        versions.withColumn("_seq", F.monotonically_increasing_id())
        .withColumn("_best", F.max(best).over(w_item.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_prev", F.lag("_best").over(w_item))
    )
    delta_cols = []
    for n in names:
        for suffix in ("", "__n"):
            new = F.coalesce(F.col(f"_best.{n}{suffix}"), F.lit(0))
            old = F.coalesce(F.col(f"_prev.{n}{suffix}"), F.lit(0))
            delta_cols.append((new - old).alias(f"{n}{suffix}"))
    event_struct = F.struct(*[F.col(c) for c in events.columns])
    probes = events.select(
        F.col(key), F.col(event_ts).alias("_ts"), F.lit(1).alias("_kind"), event_struct.alias("_event"),
    )
    changes = hist.select(
        F.col(key), F.col(version_ts).alias("_ts"), F.lit(0).alias("_kind"),
        F.lit(None).cast(probes.schema["_event"].dataType).alias("_event"), *delta_cols,
    )
    for n in names:
        for s in ("", "__n"):
            probes = probes.withColumn(f"{n}{s}", F.lit(None).cast(changes.schema[f"{n}{s}"].dataType))
    measure_cols = [f"{n}{s}" for n in names for s in ("", "__n")]
    stream = changes.unionByName(probes).withColumn("_bucket", F.trunc(F.col("_ts").cast("date"), "month"))
    # Running sums per (key, month), shifted by the totals of the key's earlier
    # months: a key's history is split by month, so no task holds all of it.
    month_totals = stream.groupBy(key, "_bucket").agg(*[F.sum(c).alias(c) for c in measure_cols])
    w_months = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = month_totals.select(
        key, "_bucket", *[F.coalesce(F.sum(c).over(w_months), F.lit(0)).alias(f"_off_{c}") for c in measure_cols]
    )
    w_key = (
        Window.partitionBy(key, "_bucket")
        .orderBy("_ts", "_kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = (
        stream.select(key, "_bucket", "_event", "_kind",
                      *[F.sum(F.col(c)).over(w_key).alias(c) for c in measure_cols])
        .filter(F.col("_kind") == 1)
        .join(offsets, [key, "_bucket"], "left")
        .select("_event", "_kind", *[(F.coalesce(F.col(c), F.lit(0)) + F.col(f"_off_{c}")).alias(c) for c in measure_cols])
    )
    out = running.select(
        *[F.col(f"_event.{c}").alias(c) for c in events.columns],
        *[F.col(f"{n}{s}") for n in names for s in ("", "__n")],
    )
    for n in names:
        out = out.withColumn(f"{n}__n", F.coalesce(F.col(f"{n}__n"), F.lit(0)))
        out = out.withColumn(n, F.when(F.col(f"{n}__n") > 0, F.col(n)))
    return out
