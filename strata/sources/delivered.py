"""Landing of delivered feed files into the raw layer.

Providers drop files (CSV, JSON lines or Parquet) listed in a delivery
manifest. Landing reads every new file with its feed's declared schema, keeps
lines that cannot be parsed in ``_corrupt_record``, adds provenance columns
and appends the rows to the feed's raw table:

* ``_source`` - the provider's code;
* ``_batch_id`` - the delivery id;
* ``_source_file`` - the file's path as listed in the manifest;
* ``_record_id`` - a hash of source, batch, file and record content: equal for
  identical records of one file, distinct otherwise.

The raw table itself records what was landed: a delivery id or a file path
already present there is skipped, so landing again changes nothing, and a
re-delivery of a landed file under a new id adds nothing. All files of one
feed and format are read by one Spark job, which is given the folders that hold
them; the manifest is joined to the rows, so no list of files is built.

Each run also adds its deliveries to ``raw.landing_record``: which run took them,
whether the file had been delivered before, and how many rows it brought.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.sources.catalog import Lakehouse, append_table
from strata.sources.workspace import bulk_listing, cut_lineage, packed_reading

CORRUPT = "_corrupt_record"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# CSV reading: an unquoted empty field is NULL, a quoted "" stays an empty
# string (the NULL marker is a control character no delivered field holds).
CSV_OPTIONS = {"header": "true", "multiLine": "false", "nullValue": "\u0001"}
PROVENANCE = ["_source", "_batch_id", "_source_file", "_record_id", CORRUPT]


def _normalize(path: F.Column) -> F.Column:
    return F.regexp_replace(path, r"^file:(//)?", "")


def with_record_id(df: DataFrame, payload: list[str]) -> DataFrame:
    """``_record_id``: SHA-256 of the provenance and the record as JSON (so
    ('a', NULL) and (NULL, 'a') differ)."""
    content = F.to_json(F.struct(*[F.col(c) for c in ["_source", "_batch_id", "_source_file", *payload]]))
    return df.withColumn("_record_id", F.sha2(content, 256))


def read_delivered(
    spark: SparkSession, paths: list[str], fmt: str, schema: StructType
) -> DataFrame:
    """Read the files of one format in folders with a declared schema; unparsable
    text lines are kept in ``_corrupt_record`` with the other columns NULL."""
    declared = schema.fieldNames()
    reader = spark.read.format(fmt)
    if fmt in ("csv", "json"):
        schema = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
        reader = (
            reader.schema(schema)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("timestampNTZFormat", TIMESTAMP_TEXT)
        )
        if fmt == "csv":
            reader = reader.options(**CSV_OPTIONS)
    else:
        reader = reader.schema(schema)
    with bulk_listing(spark):
        df = reader.option("pathGlobFilter", f"*.{fmt}").load(paths)
    df = df.withColumn("_path", F.col("_metadata.file_path"))
    if CORRUPT not in df.columns:
        return df.withColumn(CORRUPT, F.lit(None).cast("string"))
    parsed = F.col(CORRUPT).isNull()
    return df.select(*[F.when(parsed, F.col(c)).alias(c) for c in declared], CORRUPT, "_path")


def raw_schema(schema: StructType) -> StructType:
    """A feed's declared schema plus the provenance columns."""
    extra = [
        StructField("_source", StringType()), StructField("_batch_id", schema["delivery_id"].dataType)
        if "delivery_id" in schema.fieldNames() else StructField("_batch_id", StringType()),
        StructField("_source_file", StringType()), StructField("_record_id", StringType()),
        StructField(CORRUPT, StringType()),
    ]
    return StructType(list(schema.fields) + extra)


def pending_deliveries(manifest: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Manifest rows still to land: repeated entries once; ids or paths
    already landed skipped; a path listed under several new ids taken once,
    from the earliest received delivery (ties to the smaller id)."""
    m = manifest.dropDuplicates(["delivery_id"])
    if landed is not None:
        m = m.join(landed.select(F.col("_batch_id").alias("delivery_id")).distinct(), "delivery_id", "left_anti")
        m = m.join(landed.select(F.col("_source_file").alias("file_path")).distinct(), "file_path", "left_anti")
    w = Window.partitionBy("file_path").orderBy("received_at", "delivery_id")
    return m.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


def land_feed(
    spark: SparkSession,
    lake: Lakehouse,
    feed: str,
    table: str,
    schema: StructType,
    manifest: DataFrame,
    providers: DataFrame,
    landing_root: str,
) -> int:
    """Land the new deliveries of one feed into ``raw.<table>``; returns the
    number of deliveries landed by this call."""
    name = lake.table("raw", table)
    landed = None
    if spark.catalog.tableExists(name):
        landed = spark.table(name).select("_batch_id", "_source_file").distinct()  # files, not rows: scanned once
    todo = pending_deliveries(manifest.filter(F.col("feed") == feed), landed).join(
        providers.select("provider_id", F.col("provider_code").alias("_source")), "provider_id", "left"
    )
    todo = todo.select("delivery_id", "file_path", "file_format", "received_at", "_source").cache()
    root = landing_root.rstrip("/")
    taken = todo.count()
    if not taken:
        if landed is None:
            # No delivery yet: create the empty raw table so later steps can read it.
            empty = spark.createDataFrame([], raw_schema(schema))
            append_table(empty, name)
        return 0
    by_format: dict[str, list[str]] = {}
    folder = F.regexp_replace("file_path", "/?[^/]*$", "")
    for fmt, path in todo.select("file_format", folder).distinct().collect():  # a folder holds many files
        by_format.setdefault(fmt, []).append(f"{root}/{path}")
    keys = todo.select(
        F.col("delivery_id").alias("_batch_id"), F.col("file_path").alias("_source_file"), "_source",
        _normalize(F.concat(F.lit(root + "/"), F.col("file_path"))).alias("_norm"),
    )
    # One row per file, as in the file listing that Spark's driver holds anyway. Rows are
    # then matched where they are read, and never shuffled by their long paths.
    keys = F.broadcast(keys)
    payload = [f.name for f in schema.fields]
    frames = []
    for fmt, paths in sorted(by_format.items()):
        df = read_delivered(spark, paths, fmt, schema)
        df = df.withColumn("_norm", _normalize(F.col("_path"))).join(keys, "_norm").drop("_norm", "_path")
        frames.append(df.select(*payload, "_source", "_batch_id", "_source_file", CORRUPT))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    rows = with_record_id(rows, payload + [CORRUPT]).select(*payload, *PROVENANCE)
    with packed_reading(spark):
        append_table(rows, name)
    return taken


def record_landing(spark: SparkSession, lake: Lakehouse, manifest: DataFrame, tables: dict[str, str]) -> DataFrame:
    """Add the manifest's deliveries that ``raw.landing_record`` does not hold yet,
    as one more run, and return the record.

    ``status`` is ``repeated_file`` where an earlier delivery had the same path.
    ``landed_rows`` counts the rows that came with the delivery in its feed's raw
    table (``tables`` names it). Without new deliveries nothing changes.
    """
    name = lake.table("raw", "landing_record")
    new = manifest.dropDuplicates(["delivery_id"]).select("delivery_id", "provider_id", "feed", "file_path", "received_at")
    nth = F.row_number().over(Window.partitionBy("file_path").orderBy("received_at", "delivery_id"))
    new = new.withColumn("repeated", nth > 1)
    run = 1
    if spark.catalog.tableExists(name):
        known = spark.table(name)
        run = (known.agg(F.max("run")).first()[0] or 0) + 1
        paths = known.select("file_path").distinct().withColumn("seen", F.lit(True))
        new = new.join(known.select("delivery_id"), "delivery_id", "left_anti").join(paths, "file_path", "left")
        new = new.withColumn("repeated", F.col("repeated") | F.col("seen").isNotNull())
    new = cut_lineage(new)
    if run > 1 and new.isEmpty():
        return spark.table(name)
    ids = new.select(F.col("delivery_id").alias("_batch_id"))
    counts = reduce(DataFrame.unionByName, [
        spark.table(lake.table("raw", table)).select("_batch_id").join(ids, "_batch_id", "left_semi")
        .groupBy("_batch_id").agg(F.count(F.lit(1)).alias("landed_rows"))
        for table in tables.values()
    ])
    rows = new.join(counts.withColumnRenamed("_batch_id", "delivery_id"), "delivery_id", "left").select(
        "delivery_id", "provider_id", "feed", "file_path", F.lit(run).alias("run"),
        F.when(F.col("repeated"), "repeated_file").otherwise("landed").alias("status"),
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
    )
    append_table(rows, name)
    return spark.table(name)
