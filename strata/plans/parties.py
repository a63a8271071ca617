"""People and companies from sources without reliable documents, linked to parties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.docs import doc_key, doc_valid, phone_digits
from strata.functions.parse import parse_date
from strata.functions.text import clean
from strata.operators.graph import connected_components
from strata.operators.linkage import match_probability, neighbour_pairs
from strata.plans.bureau import BOTH_DATES, Feeds
from strata.plans.matching import ACCENTED, PLAIN
from strata.sources.catalog import Lakehouse, lakehouse_for, overwrite_table
from strata.sources.workspace import cut_lineage

#: Compared fields and their numbers of levels.
LEVELS = {"name": 4, "born": 3, "email": 2, "phone": 2, "doc": 2, "city": 2}
REACH = 10
LEAST_PROBABILITY = 0.9


def comparable(records: DataFrame) -> DataFrame:
    """Party records in the form in which they are compared; blanks are NULL."""
    folded = F.upper(F.translate("full_name", ACCENTED, PLAIN))
    words = F.filter(F.split(F.regexp_replace(folded, "[^A-Z]+", " "), " "), lambda w: w != "")
    key = doc_key("doc_number")
    return records.select(
        "record_id", F.array_sort(words).alias("name"), parse_date(clean("birth_date"), BOTH_DATES).alias("born"),
        F.lower(clean("email")).alias("email"), phone_digits("phone").alias("phone"), F.when(doc_valid(key), key).alias("doc"),
        F.upper(F.translate(clean("city"), ACCENTED, PLAIN)).alias("city"),
    )


def _keys() -> Column:
    """What candidates share: a contact, a document, or a birth date or place with part of the name."""
    long = F.filter("name", lambda w: F.length(w) > 2)
    near = F.transform(long, lambda w: F.concat(F.lit("b"), F.col("born").cast("string"), F.soundex(w)))
    home = F.transform(long, lambda w: F.concat(F.lit("c"), F.col("city"), w))
    single = [F.concat(F.lit(p), F.col(c)) for p, c in (("e", "email"), ("p", "phone"), ("d", "doc"))]
    return F.concat(F.array(*single), F.coalesce(near, F.array()), F.coalesce(home, F.array()))


def _name_level(a: Column, b: Column) -> Column:
    """3: every word of the shorter name has its like in the other; 2 and 1: all but one,
    and any; 0: none. Words are alike up to one letter, or as an initial."""
    short, long = F.when(F.size(a) <= F.size(b), a).otherwise(b), F.when(F.size(a) <= F.size(b), b).otherwise(a)
    initial = lambda v, w: (F.least(F.length(v), F.length(w)) == 1) & (F.substring(v, 1, 1) == F.substring(w, 1, 1))
    alike = F.size(F.filter(short, lambda w: F.exists(long, lambda v: (F.levenshtein(v, w) <= 1) | initial(v, w))))
    level = F.when(alike == 0, 0).when(alike == F.size(short), 3).when(alike == F.size(short) - 1, 2).otherwise(1)
    return F.when(F.size(short) > 0, level)


def compared(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Pairs (a, b) with the level of agreement of each field; NULL where one is missing."""
    whole = F.struct(*[c for c in records.columns if c != "record_id"])
    x, y = (records.select(F.col("record_id").alias(side), whole.alias(f"of_{side}")) for side in "ab")
    both = pairs.join(x, "a").join(y, "b")
    same = {c: (F.col(f"of_a.{c}") == F.col(f"of_b.{c}")).cast("int") for c in ("email", "phone", "doc", "city")}
    days = [F.date_format(f"of_{side}.born", "yyyyMMdd") for side in "ab"]
    born = F.when(days[0] == days[1], 2).when(F.levenshtein(*days) == 1, 1).when(days[0].isNotNull() & days[1].isNotNull(), 0)
    return both.select("a", "b", _name_level(F.col("of_a.name"), F.col("of_b.name")).alias("name"), born.alias("born"), *(v.alias(k) for k, v in same.items()))


def party_groups(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Each party record with its party, named by the smallest record id (silver.parties)."""
    records = cut_lineage(comparable(Feeds(spark, tables_dir).table("party_records")))
    order = records.withColumn("sorted", F.array_join("name", " "))
    pairs = cut_lineage(compared(neighbour_pairs(order, "record_id", _keys(), ["born", "sorted"], REACH), records))
    sure = match_probability(pairs, LEVELS).filter(F.col("probability") >= LEAST_PROBABILITY)
    groups = connected_components(sure.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    found = records.select("record_id").join(groups.withColumnRenamed("node", "record_id"), "record_id", "left")
    lake = lakehouse_for(spark, lake, "parties")
    overwrite_table(found.select("record_id", F.coalesce("component", "record_id").alias("party_id")), lake.table("silver", "parties"))
    return spark.table(lake.table("silver", "parties"))


def party_match_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the groups agree with the pairs that reviewers judged, in one row: precision is
    the share of joined pairs that are the same party, recall the share of those joined."""
    groups = party_groups(spark, tables_dir)
    reviews = Feeds(spark, tables_dir).table("match_reviews")
    for side in "ab":
        reviews = reviews.join(groups.select(F.col("record_id").alias(f"record_{side}"), F.col("party_id").alias(f"party_{side}")), f"record_{side}", "left")
    joined, same = F.coalesce(F.col("party_a") == F.col("party_b"), F.lit(False)), F.col("same_party")
    counts = reviews.agg(
        F.count("*").alias("reviewed"), F.count_if(same).alias("same"), F.count_if(joined).alias("joined"), F.count_if(joined & same).alias("both")
    )
    return counts.select(
        "reviewed", "same", "joined", F.try_divide("both", "joined").alias("precision"), F.try_divide("both", "same").alias("recall")
    )
