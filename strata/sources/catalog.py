"""Catalog operations on layered tables (raw, bronze, silver, gold).

A layer is a namespace of the session catalog; a table is ``layer.table``.
These functions wrap the plain Spark calls a user of a Spark lakehouse runs:
``CREATE SCHEMA``, ``SHOW NAMESPACES``, ``createDataFrame``, ``saveAsTable``,
``spark.table``, ``spark.sql`` and ``limit``; the additions are safety (staged
overwrite, bounded readiness wait) and layer-prefix handling for isolated runs.
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass, field
from typing import Any, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType
from pyspark.sql.utils import AnalysisException

from strata.sources.workspace import cut_lineage, scratch_dir

LAYERS = ("raw", "bronze", "silver", "gold")


# ---------------------------------------------------------------- layers

def create_layer(spark: SparkSession, name: str, location: str | None = None) -> bool:
    """Create a layer (namespace) if missing. Returns True when it was created.

    Names fold to lower case, so BRONZE and bronze are one layer. An existing
    layer and its tables are left exactly as they are.
    """
    name = name.lower()
    if spark.catalog.databaseExists(name):
        return False
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}`{loc}")
    return True


def _like_to_regex(pattern: str) -> str:
    parts = [re.escape(p.strip().lower()).replace(r"\*", ".*") for p in pattern.split("|")]
    return "^(" + "|".join(parts) + ")$"


def list_layers(spark: SparkSession, pattern: str | None = None) -> DataFrame:
    """Namespaces of the session catalog, lower case, optionally filtered.

    In ``pattern`` ``*`` matches any characters and ``|`` separates
    alternatives; matching ignores case. Tables are never listed.
    """
    names = spark.sql("SHOW NAMESPACES").select(F.lower(F.col("namespace")).alias("namespace"))
    if pattern is not None:
        names = names.filter(F.col("namespace").rlike(_like_to_regex(pattern)))
    return names


def wait_for_catalog(spark: SparkSession, timeout_s: float = 60.0, poll_s: float = 1.0) -> None:
    """Block until the catalog answers a namespace listing, at most ``timeout_s``."""
    deadline = time.monotonic() + timeout_s
    last: Exception | None = None
    while True:
        try:
            spark.sql("SHOW NAMESPACES").limit(1).collect()
            return
        except Exception as exc:  # the catalog service is not reachable yet
            last = exc
        if time.monotonic() >= deadline:
            raise TimeoutError(f"catalog did not answer within {timeout_s}s") from last
        time.sleep(poll_s)


@dataclass
class Lakehouse:
    """Names of the four layers, optionally prefixed for isolated runs.

    ``root`` is where new layers store their tables (a shared file-system URI);
    when omitted, a fresh folder under the session's checkpoint root is used so
    that stale folders of earlier sessions never collide with new tables.
    """

    spark: SparkSession
    prefix: str = ""
    root: str | None = None
    locations: dict[str, str] = field(default_factory=dict)

    def layer(self, name: str) -> str:
        return f"{self.prefix}{name}".lower()

    def table(self, layer: str, table: str) -> str:
        return f"{self.layer(layer)}.{table.lower()}"

    def location(self, layer: str) -> str:
        if layer in self.locations:
            return self.locations[layer]
        if self.root is None:
            self.root = scratch_dir(self.spark, "lakehouse")
        return f"{self.root}/{self.layer(layer)}.db"

    def bootstrap(self, layers: Sequence[str] = LAYERS, timeout_s: float = 60.0) -> list[str]:
        """Wait for the catalog, then create each missing layer. Returns the
        layers created by this call."""
        wait_for_catalog(self.spark, timeout_s)
        created = []
        for name in layers:
            if create_layer(self.spark, self.layer(name), self.location(name)):
                created.append(name)
        return created

    def layers(self) -> DataFrame:
        """Layers of this lakehouse that exist, with the prefix removed."""
        wanted = [self.layer(n) for n in LAYERS]
        existing = list_layers(self.spark).filter(F.col("namespace").isin(wanted))
        n = len(self.prefix)
        return existing.select(F.expr(f"substring(namespace, {n + 1})").alias("layer"))


def isolated_lakehouse(spark: SparkSession, label: str) -> Lakehouse:
    """A bootstrapped lakehouse with a unique prefix, for one job run."""
    lake = Lakehouse(spark, prefix=f"{label}_{uuid.uuid4().hex[:8]}_")
    lake.bootstrap()
    return lake


def lakehouse_for(spark: SparkSession, lake: "Lakehouse | None", label: str) -> Lakehouse:
    """The given lakehouse, or a fresh isolated one for a job run on its own."""
    return lake if lake is not None else isolated_lakehouse(spark, label)


# ---------------------------------------------------------------- rows and tables

def from_rows(spark: SparkSession, rows: Iterable[Sequence[Any]], columns: Sequence[str]) -> DataFrame:
    """A frame from literal rows; names by position, types inferred.

    Meant for seed and lookup tables of known, small size: the rows travel
    from the Python process, so big data should be read from files instead.
    """
    rows = [tuple(r) for r in rows]
    inferred = spark.createDataFrame(rows, list(columns)).schema
    # Datetimes without a zone stay as they are, whatever the session's time zone.
    plain = [StructField(f.name, TimestampNTZType() if f.dataType == TimestampType() else f.dataType) for f in inferred]
    return spark.createDataFrame(rows, StructType(plain))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def overwrite_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Replace a managed table's rows and schema with ``df``.

    The new rows are written to a staging table in the same layer first; only
    after that write succeeds is the old table dropped and the staging table
    renamed. A failed write therefore leaves the old table readable, and a
    table can be overwritten from its own rows. The swap assumes one writer
    per table. Fails, creating nothing, when the layer does not exist.
    """
    spark = df.sparkSession
    layer, _, table = name.lower().rpartition(".")
    if layer and not spark.catalog.databaseExists(layer):
        raise ValueError(f"layer '{layer}' does not exist")
    suffix = f"__staging_{uuid.uuid4().hex[:8]}"
    staging = f"{layer}.{table}{suffix}" if layer else f"{table}{suffix}"
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(staging)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def append_table(df: DataFrame, name: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Append rows to a managed table, creating it on first use."""
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame, touched: DataFrame | None = None) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition
    overwrite); files of every other partition stay untouched.

    ``touched`` holds the partition values that ``rows`` stands for, in the
    table's partition column: those without rows any more are dropped.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        staged = cut_lineage(rows.select(*spark.table(table).columns))
        staged.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)
    if touched is not None:
        column = touched.columns[0]
        left = touched.dropna().distinct().join(staged.select(column).distinct(), column, "left_anti")
        for row in left.select(F.col(column).cast("string")).collect():  # partitions, not rows
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = '{row[0]}')")
    spark.catalog.refreshTable(table)


def read_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a catalog table by its layer-qualified name (case-insensitive).

    With ``columns``, only those columns in that order; a missing table or
    column raises an AnalysisException.
    """
    df = spark.table(name)
    if columns is not None:
        df = df.select(*columns)
    return df


def run_sql(spark: SparkSession, text: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Any Spark SQL over the layers' tables, with named parameters (``:name``).

    Table names can be parameters too, through ``IDENTIFIER(:t)``.
    """
    return spark.sql(text, args=args) if args else spark.sql(text)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Any] | None = None) -> DataFrame:
    """First ``n`` rows. Without ``order_by`` which rows is not defined (as in
    ``show()``); with it, the preview repeats exactly from run to run and Spark
    plans a top-k (``TakeOrderedAndProject``), not a full sort."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def attach_table(
    spark: SparkSession, name: str, path: str, fmt: str = "parquet",
    schema: StructType | Sequence[tuple[str, str]] | None = None, partition_by: Sequence[str] = (),
) -> DataFrame:
    """Register files written by an earlier session as a table, without copying.

    Partition folders (``col=value``) are discovered and registered. Attaching
    a name that already exists fails and changes nothing. Folder names carry no
    types; to keep those of partition columns, give the schema (or pairs of column
    name and type) and the columns.
    """
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name} already exists")
    if schema is None:
        spark.catalog.createTable(name, path=path, source=fmt)
    else:
        pairs = [(f.name, f.dataType.simpleString()) for f in schema] if isinstance(schema, StructType) else schema
        columns = ", ".join(f"`{column}` {kind}" for column, kind in pairs)
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        place = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt}{parts} LOCATION '{place}'")
    try:
        spark.catalog.recoverPartitions(name)
    except AnalysisException:
        pass  # not a partitioned table
    return spark.table(name)


# ---------------------------------------------------------------- recovery

#: What staged writes add to a table's name until they are swapped in.
STAGED = "__(staging|layout)_[0-9a-f]{8}$"


def _table_folders(spark: SparkSession, folder: str) -> list[tuple[str, str, list[str]]]:
    """(table, its folder, its partition columns) of the Parquet tables below a layer's folder.

    A write that was stopped between dropping the old table and renaming the new one
    leaves only the staged folder; it then stands for the table.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        .load(folder).select("path")
    )
    inner = re.escape(re.sub("^[a-z0-9]+:/*", "/", folder).rstrip("/"))
    below = f"{inner}/([^/]+)/(.*)$"
    rel = files.select(F.regexp_extract("path", below, 1).alias("folder"), F.regexp_extract("path", below, 2).alias("file"))
    name = F.regexp_replace("folder", STAGED, "")
    found = rel.filter("folder <> ''").groupBy(name.alias("name")).agg(
        F.min(F.struct((F.col("folder") != name).alias("staged"), "folder", "file")).alias("first")
    )
    return [
        (r["name"], f"{folder.rstrip('/')}/{r['first']['folder']}", re.findall("([^/=]+)=[^/]*/", r["first"]["file"]))
        for r in found.orderBy("name").collect()  # tables, not rows
    ]


def rebuild_catalog(lake: Lakehouse, layers: Sequence[str] = LAYERS) -> list[str]:
    """Make every table below the layers' folders queryable by name again.

    For a catalog that is lost while the files remain. Missing layers are created; each
    table is registered where it lies, with the schema in its files' footers and all its
    partitions. Nothing is copied or changed, and registered tables stay as they are.
    Returns the names registered by this call.

    Folder names carry no types. A partition column takes the type that other tables give
    to a column of its name, if its values allow it; else whole numbers become BIGINT.
    """
    spark, lost, types = lake.spark, {}, {}
    for layer in layers:
        folder = lake.location(layer)
        create_layer(spark, lake.layer(layer), folder)
        for table, path, parts in _table_folders(spark, folder):
            schema = spark.read.option("mergeSchema", "true").parquet(path).schema
            for field_ in schema:
                if field_.name not in parts:
                    types.setdefault(field_.name.lower(), set()).add(field_.dataType.simpleString())
            if not spark.catalog.tableExists(lake.table(layer, table)):
                lost[lake.table(layer, table)] = (path, schema, parts)
    for name, (path, schema, parts) in lost.items():
        columns = []
        for field_ in schema:
            kind = field_.dataType.simpleString()
            if field_.name in parts and kind != "string":
                kind = {"int": "bigint"}.get(kind, kind)
                elsewhere = types.get(field_.name.lower(), set())
                kind = next(iter(elsewhere)) if len(elsewhere) == 1 else kind
            columns.append((field_.name, kind))
        attach_table(spark, name, path, schema=columns, partition_by=parts)
    return list(lost)


def column_counts(spark: SparkSession, name: str) -> DataFrame:
    """(column_name, data_type, rows, non_null_values) of a table, in one pass over it."""
    table = spark.table(name)
    counted = table.agg(F.count(F.lit(1)).alias("all"), *(F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(table.schema)))
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("all").alias("rows"), F.col(f"n{i}").alias("non_null_values"))
        for i, f in enumerate(table.schema)
    ]
    return counted.select(F.inline(F.array(*entries)))
