"""Repeatable stratified sampling without replacement.

Each row gets a pseudo-random number from a hash of the seed and its content,
so the choice does not depend on partitioning or task order: the same seed
and input give the same sample. To keep the per-stratum ranking small, rows
are first thinned by a threshold that leaves comfortably more than the wanted
count; strata where the thinning left too few rows are taken in full before
ranking, so the count per stratum is always exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MASK = 0x7FFFFFFFFFFFFFFF


def sample_size(rows: Column, fraction: float, minimum: int) -> Column:
    """min(rows, max(minimum, round_half_up(fraction x rows)))."""
    wanted = F.floor(rows * F.lit(fraction) + F.lit(0.5))
    return F.least(rows, F.greatest(F.lit(minimum), wanted)).cast("long")


def stratified_sample(df: DataFrame, strata: list[str], fraction: float, minimum: int, seed: int) -> DataFrame:
    """``sample_size`` rows per stratum, chosen at random without replacement."""
    cols = df.columns
    # Identical rows are numbered, so that each has a chance of its own. They are counted
    # after an even spread, so no task holds the distinct rows of a whole large file.
    spread = df.withColumn("_at", F.monotonically_increasing_id()).repartition("_at").drop("_at")
    copies = spread.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rows = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).drop("_copies")
    u = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in cols], "_copy").bitwiseAND(F.lit(_MASK)) / F.lit(float(2**63))
    scored = rows.withColumn("_u", u)
    sizes = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("_r")).withColumn(
        "_k", sample_size(F.col("_r"), fraction, minimum)
    ).withColumn("_t", F.least(F.lit(1.0), (F.col("_k") * 1.5 + 20) / F.col("_r")))
    thinned = scored.join(sizes, strata).filter(F.col("_u") < F.col("_t"))
    left = thinned.groupBy(*strata).agg(F.count(F.lit(1)).alias("_s"))
    short = sizes.join(left, strata, "left").filter(F.coalesce("_s", F.lit(0)) < F.col("_k")).select(*strata)
    refill = scored.join(short, strata, "left_semi").join(sizes, strata)
    pool = thinned.join(short, strata, "left_anti").unionByName(refill)
    w = Window.partitionBy(*strata).orderBy("_u")
    return pool.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= F.col("_k")).select(*cols)
