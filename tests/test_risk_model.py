"""Held-out quality of the default model, and point-in-time features."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from compare import diff, duck
from strata.plans import risk


def test_holdout_discrimination_and_calibration(spark, sf001):
    scores = risk.default_risk_model(spark, sf001)
    flags = spark.read.parquet(f"{sf001}/default_flags.parquet")
    assert scores.count() == flags.count()
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    held = (
        scores.filter("split = 'holdout'").join(flags, "doc_number")
        .withColumn("label", F.col("defaulted_12m").cast("double"))
    )
    assert held.filter(~F.substring("doc_number", -1, 1).isin("7", "8", "9")).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    mean_score, rate = held.agg(F.avg("score"), F.avg("label")).first()
    assert auc >= 0.65
    assert abs(mean_score - rate) <= 0.05


def test_deciles_cover_holdout(spark, sf001):
    table = risk.default_model_evaluation(spark, sf001).orderBy("decile").collect()
    n = spark.read.parquet(f"{sf001}/default_flags.parquet").filter(
        F.substring("doc_number", -1, 1).isin("7", "8", "9")
    ).count()
    assert [r["decile"] for r in table] == list(range(1, 11))
    assert [r["subjects"] for r in table] == [(d * n) // 10 - ((d - 1) * n) // 10 for d in range(1, 11)]
    assert table[-1]["observed_rate"] > table[0]["observed_rate"]


def test_features_match_sql(spark, odd):
    assert diff(risk.subject_risk_features(spark, odd), duck(odd), risk.RISK_FEATURES_SQL) is None


def test_model_reads_few_partitions_however_many_tasks_made_its_input(spark, sf0001, monkeypatch):
    class Seen(Exception):
        pass

    def train(features):
        raise Seen(features.rdd.getNumPartitions())

    made = risk.risk_features
    monkeypatch.setattr(risk, "risk_features", lambda *args: made(*args).repartition(40))
    monkeypatch.setattr(risk, "train_default_model", train)
    for job in (risk.default_risk_model, risk.default_model_evaluation):
        with pytest.raises(Seen) as seen:
            job(spark, sf0001)
        assert seen.value.args[0] < 20
