"""Fuzzy matching of subject records that describe the same party.

Records are matched when they share any strong blocking key, and matches are
closed transitively with connected components. Keys are built so that typical
feed defects still meet:

* name key: birth date plus the sorted phonetic (Soundex) codes of the name's
  words, after folding accents and case - tolerant to typos that keep the
  sound of a word, to word order and to spacing;
* e-mail (trimmed, lower case) with the birth date, and phone digits
  (country code dropped) with the birth date - people of one household share
  contacts but not birth dates;
* the document key, when it is a valid one.

Each record is linked to the smallest record that has the same key, so a key
shared by many records adds one edge per record, never one per pair of records,
and a key of one record adds none; components are found by the graph operator for
connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.docs import doc_valid
from strata.operators.graph import connected_components
from strata.plans.bureau import SUBJECT_FIELDS, Feeds, conformed
from strata.sources.workspace import cut_lineage

# Accented letters of the feeds' languages and their unaccented forms.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑáàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCNaaaaaeeeeiiiiooooouuuucn"


def name_key(name: F.Column, birth: F.Column) -> F.Column:
    folded = F.upper(F.translate(name, ACCENTED, PLAIN))
    words = F.filter(F.split(F.regexp_replace(folded, "[^A-Z ]", " "), " +"), lambda w: F.length(w) > 1)
    codes = F.array_sort(F.transform(words, lambda w: F.soundex(w)))
    return F.when(
        birth.isNotNull() & (F.size(codes) >= 2),
        F.concat_ws("|", birth.cast("string"), F.array_join(codes, " ")),
    )


def shared_key_edges(keys: DataFrame) -> DataFrame:
    """Edges (src, dst) from each record to the smallest record that shares a key with
    it; ``keys`` has (record_id, k). A key that only one record has adds nothing. Ids are
    given as bytes, half as long as their hex text and in the same order."""
    ids = keys.select(F.unhex("record_id").alias("src"), "k")
    least = ids.groupBy("k").agg(F.min("src").alias("dst"), F.max("src").alias("_last"))
    shared = least.filter(F.col("dst") != F.col("_last")).drop("_last")
    return ids.join(shared, "k").filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def fuzzy_subject_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conformed subject record with the match group it falls in."""
    raw = Feeds(spark, tables_dir).subjects_raw
    typed = conformed(raw, SUBJECT_FIELDS).filter(F.size("_errors") == 0).drop("_errors")
    rec_id = F.sha2(F.to_json(F.struct(*[F.col(c) for c in typed.columns])), 256)
    # Materialized once: every key below reads the same conformed records.
    records = cut_lineage(typed.withColumn("record_id", rec_id).dropDuplicates(["record_id"]))
    valid_doc = doc_valid(F.col("doc_key"))
    keys = (
        records.select("record_id", F.concat(F.lit("n:"), name_key(F.col("full_name"), F.col("birth_date"))).alias("k"))
        .unionByName(records.select("record_id", F.concat_ws("|", F.lit("e"), "email", "birth_date").alias("k"),
                                    (F.col("email").isNotNull() & F.col("birth_date").isNotNull()).alias("_ok")).filter("_ok").drop("_ok"))
        .unionByName(records.select("record_id", F.concat_ws("|", F.lit("p"), "phone", "birth_date").alias("k"),
                                    (F.col("phone").isNotNull() & F.col("birth_date").isNotNull()).alias("_ok")).filter("_ok").drop("_ok"))
        .unionByName(records.select("record_id", F.when(valid_doc, F.concat(F.lit("d:"), F.col("doc_key"))).alias("k")))
        .dropna()
        .distinct()
    )
    groups = connected_components(shared_key_edges(keys)).select(
        F.lower(F.hex("node")).alias("record_id"), F.lower(F.hex("component")).alias("component")
    )
    labelled = records.join(groups, "record_id", "left").withColumn(
        "match_group", F.coalesce("component", "record_id")
    )
    stats = labelled.groupBy("match_group").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.count_distinct(F.when(valid_doc, F.col("doc_key"))).alias("group_doc_keys"),
    )
    return labelled.join(stats, "match_group").select(
        "record_id", "doc_key", "full_name", "birth_date", "email", "phone", "provider_id", "delivery_id",
        "match_group", "group_size", "group_doc_keys",
    )
