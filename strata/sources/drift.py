"""Landing of JSON-lines files whose members change over time.

Providers add members, drop, rename and retype them. Each landing run looks at the new
files' members and keeps what it learns in a registry, ``raw.<table>_layouts``: under
which column a member is stored and which type holds all its values so far. A run that
brings nothing new uses the newest version; any other writes the next one.

``raw.<table>`` keeps every value as text, one column per meaning, so no file written
earlier ever has to change: a new column is added to the table, and is NULL in older
rows. :func:`read_landed` gives all rows, old and new, the types of the newest version.

Rows are partitioned by landing run. A run that was stopped before its files were noted
in ``raw.<table>_files`` is repeated under the same number and replaces its own rows;
files once noted are never landed again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.catalog import Lakehouse, append_table, replace_partitions
from strata.sources.workspace import cut_lineage

CORRUPT = "_corrupt_record"
LAYOUT = "version int, member string, column_name string, data_type string"


def wider(a: str | None, b: str | None) -> str | None:
    """The narrowest type that holds the values of both; None stands for no value yet."""
    if a is None or b is None or a == b:
        return a or b
    return "double" if {a, b} == {"bigint", "double"} else "string"


def _plain_type(variant: str) -> str | None:
    """Column type for a JSON value's type; objects and lists stay JSON text."""
    name = variant.split("(")[0]
    return {"VOID": None, "BOOLEAN": "boolean", "BIGINT": "bigint", "DECIMAL": "double", "DOUBLE": "double"}.get(name, "string")


def members_of(lines: DataFrame) -> dict[str, str | None]:
    """Each member of the JSON objects in ``line`` with the type that holds its values."""
    seen = lines.sparkSession.sql(
        "SELECT DISTINCT m.key, schema_of_variant(m.value) AS kind "
        "FROM {lines}, LATERAL variant_explode(try_parse_json(line)) AS m WHERE m.key IS NOT NULL", lines=lines,
    )
    found: dict[str, str | None] = {}
    for key, kind in sorted(map(tuple, seen.collect())):  # kinds of members, not rows
        found[key] = wider(found.get(key), _plain_type(kind))
    return found


def current_layout(spark: SparkSession, lake: Lakehouse, table: str) -> tuple[int, dict[str, tuple[str, str | None]]]:
    """The newest version and its (column, type) by member; version 0 has none."""
    name = lake.table("raw", f"{table}_layouts")
    if not spark.catalog.tableExists(name):
        return 0, {}
    layouts = spark.table(name)
    newest = layouts.join(layouts.agg(F.max("version").alias("version")), "version").collect()
    return newest[0]["version"], {r["member"]: (r["column_name"], r["data_type"]) for r in newest}


def _as_text(layout: dict[str, tuple[str, str | None]]) -> list[Column]:
    """One text column per column of a layout, from whichever of its members a row has."""
    columns: dict[str, list[Column]] = {}
    for member, (column, _) in sorted(layout.items(), key=lambda x: (x[0] != x[1][0], x[0])):
        columns.setdefault(column, []).append(F.col("members")[member])
    return [F.coalesce(*values).alias(column) for column, values in columns.items()]


def land_changing_lines(lake: Lakehouse, table: str, lines: DataFrame, names: dict[str, str]) -> int:
    """Land the lines of files not landed yet; returns the number of such files.

    ``lines`` has (file_path, line). ``names`` gives the column of members that are
    called otherwise there; other members keep their name. A line that is no JSON object
    is kept in ``_corrupt_record``.
    """
    spark, target, done = lake.spark, lake.table("raw", table), lake.table("raw", f"{table}_files")
    run, new = 1, lines.select("file_path", "line")
    if spark.catalog.tableExists(done):
        landed = spark.table(done)
        run = landed.agg(F.max("run")).first()[0] + 1
        new = new.join(landed.select("file_path"), "file_path", "left_anti")
    files = cut_lineage(new.select("file_path").distinct())
    count = files.count()
    if count == 0:
        return 0
    version, known = current_layout(spark, lake, table)
    layout = dict(known)
    for member, kind in members_of(new).items():
        column, before = layout.get(member, (names.get(member, member), None))
        layout[member] = (column, wider(before, kind))
    if layout != known:
        version += 1
        append_table(
            spark.createDataFrame([(version, member, *entry) for member, entry in sorted(layout.items())], LAYOUT),
            lake.table("raw", f"{table}_layouts"),
        )
    whole = F.try_parse_json("line").isNotNull()
    parsed = new.withColumn("members", F.when(whole, F.from_json("line", "map<string,string>")))
    rows = parsed.select(
        *_as_text(layout), F.col("file_path").alias("_source_file"), F.lit(version).alias("_layout"),
        F.when(F.col("members").isNull(), F.coalesce("line", F.lit(""))).alias(CORRUPT), F.lit(run).alias("_run"),
    )
    if spark.catalog.tableExists(target):
        fresh = [c for c in rows.columns if c not in spark.table(target).columns]
        if fresh:
            spark.sql(f"ALTER TABLE {target} ADD COLUMNS ({', '.join(f'`{c}` STRING' for c in fresh)})")
        replace_partitions(spark, target, rows)
    else:
        append_table(rows, target, partition_by=["_run"])
    append_table(files.withColumn("run", F.lit(run)), done)
    return count


def read_landed(lake: Lakehouse, table: str) -> DataFrame:
    """All landed rows under the newest layout. A column that several members share has a
    type that holds the values of each."""
    _, layout = current_layout(lake.spark, lake, table)
    types: dict[str, str | None] = {}
    for column, kind in layout.values():
        types[column] = wider(types.get(column), kind)
    rows = lake.spark.table(lake.table("raw", table))
    typed = [F.col(f"`{c}`").cast(kind or "string").alias(c) for c, kind in types.items()]
    return rows.select(*typed, *(c for c in ("_source_file", "_layout", CORRUPT)))
