"""Layer operators on small made-up frames, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.parse import parse_decimal, parse_int
from strata.operators.conform import Field, conform
from strata.operators.latest import latest_per_key, split_latest
from strata.operators.lineage import reconcile, trace_rows
from strata.operators.references import check_references, flag_matches
from strata.operators.validate import validate
from strata.operators.model import entity_profile


def test_conform_rejects_failed_casts_with_original_text(spark):
    raw = spark.createDataFrame(
        [("a", " 7 ", "1.50"), ("b", "x", "2"), ("c", "", "n/a"), ("d", None, "")],
        "k string, n string, amt string",
    )
    fields = [Field("k", "k"), Field("n", "n", parse_int, checked=True), Field("amt", "amt", parse_decimal, checked=True)]
    typed, rejects = conform(raw, fields)
    assert sorted(r["k"] for r in typed.collect()) == ["a", "d"]
    rej = {r["k"]: (r["n"], list(r["_errors"])) for r in rejects.collect()}
    assert rej == {"b": ("x", ["n"]), "c": ("", ["amt"])}
    assert typed.count() + rejects.count() == raw.count()


def test_validate_lists_every_broken_rule_null_is_broken(spark):
    df = spark.createDataFrame([(1, 5), (None, -1), (2, None)], "a int, b int")
    passed, rejects = validate(df, [("a_present", F.col("a").isNotNull()), ("b_positive", F.col("b") > 0)])
    assert passed.count() == 1
    got = sorted(tuple(r["failed_rules"]) for r in rejects.collect())
    assert got == [("a_present", "b_positive"), ("b_positive",)]


def test_references_never_multiply_and_null_is_orphan(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k int")
    parent = spark.createDataFrame([(2,), (2,), (3,)], "k int")
    linked, orphans = check_references(child, parent, ["k"])
    assert sorted(r["k"] for r in linked.collect()) == [2, 2]
    assert linked.count() + orphans.count() == child.count()
    flagged = flag_matches(child, parent, ["k"], "linked")
    assert flagged.count() == child.count()
    assert flagged.filter("linked").count() == 2


def test_latest_ties_nulls_last_and_counts(spark):
    rows = [
        ("x", 1, dt.datetime(2025, 1, 1), "b"),
        ("x", 2, dt.datetime(2025, 1, 1), "a"),
        ("x", 3, None, "c"),
        ("y", None, None, "z"),
        ("y", None, None, "z"),
    ]
    df = spark.createDataFrame(rows, "k string, d int, t timestamp_ntz, name string")
    order = [("t", "desc"), ("d", "desc"), ("name", "asc")]
    cur = {r["k"]: r for r in latest_per_key(df, ["k"], order, "n").collect()}
    assert cur["x"]["d"] == 2 and cur["x"]["n"] == 3
    assert cur["y"]["n"] == 2
    current, superseded = split_latest(df, ["k"], order)
    assert current.count() == 2 and superseded.count() == 3
    assert {r["d"] for r in current.filter("k = 'x'").collect()} == {2}


def test_reconcile_catches_lost_and_duplicated_rows(spark):
    source = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, None)], "id int, v string")
    outcomes = spark.createDataFrame(
        [(1, "a", "kept"), (2, "b", "kept"), (2, "b", "kept"), (2, "b", "kept")],
        "id int, v string, outcome string",
    )
    got = {r["outcome"]: r["rows"] for r in reconcile(source, outcomes, ["kept", "rejected"]).collect()}
    assert got == {"kept": 4, "rejected": 0, "lost": 1, "unexpected": 1}


def test_trace_rows_null_safe_and_keeps_copies(spark):
    cand = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    chosen = spark.createDataFrame([(1, None)], "a int, b string")
    assert trace_rows(cand, chosen, ["a", "b"]).count() == 2


def test_entity_profile_zero_counts_and_no_multiplication(spark):
    ents = spark.createDataFrame([("p",), ("q",)], "id string")
    a = spark.createDataFrame([("p", 3)], "id string, n bigint")
    b = spark.createDataFrame([("p", 1.5)], "id string, m double")
    out = {r["id"]: r for r in entity_profile(ents, "id", [a, b], counts=["n"]).collect()}
    assert out["q"]["n"] == 0 and out["q"]["m"] is None and out["p"]["n"] == 3
