"""Credit-risk learning: point-in-time features, a default model, evaluation.

Features use only what the bureau knew before each subject's reference date,
so a model trained on them does not see the future. The model is Spark ML's
logistic regression, trained and applied as distributed jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.docs import doc_key
from strata.operators.latest import latest_per_key
from strata.operators.ordering import with_positions
from strata.plans.bureau import BUREAU_SQL, PAYMENT_ORDER, VALID_STATUSES, Bureau, Feeds
from strata.sources.catalog import Lakehouse, lakehouse_for, overwrite_table
from strata.sources.workspace import cut_lineage, scratch_dir

FEATURES = [
    "contracts", "active_contracts", "providers", "total_limit", "installments_12m",
    "late_12m", "late_share_12m", "max_days_late_12m", "inquiries_6m",
]
HOLDOUT_DIGITS = ("7", "8", "9")
SEED = 42


def risk_features(b: Bureau, flags: DataFrame, inquiries: DataFrame) -> DataFrame:
    """One feature row per labelled subject, from data known before its
    reference date R."""
    labels = flags.select("doc_number", "reference_date", "defaulted_12m").withColumn(
        "doc_key", doc_key("doc_number")
    )
    r = F.col("reference_date").cast("timestamp_ntz")
    keys = labels.select("doc_key", "reference_date").dropna().distinct()
    # Contracts known before R: highest revision per contract.
    contracts = (
        b.contracts_bronze.filter(F.col("status").isin(*VALID_STATUSES))
        .join(keys, "doc_key")
        .filter(F.col("reported_at") < r)
        .select("doc_key", "reference_date", "contract_key", "provider_id", "status", "credit_limit",
                "revision", "reported_at", "delivery_id")
    )
    current = latest_per_key(
        contracts, ["doc_key", "reference_date", "contract_key"],
        [("revision", "desc"), ("reported_at", "desc"), ("delivery_id", "desc")],
    )
    active = F.col("status") == "active"
    contract_stats = current.groupBy("doc_key", "reference_date").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(active).alias("active_contracts"),
        F.count_distinct("provider_id").alias("providers"),
        F.sum(F.when(active, F.col("credit_limit"))).cast("double").alias("total_limit"),
    )
    # Installments of those contracts reported before R: latest report each.
    owners = current.select("contract_key", "doc_key", "reference_date")
    reports = (
        b.payments_valid.join(owners, "contract_key")
        .filter(F.col("reported_at") < r)
        .withColumn("_has_paid_date", F.col("paid_date").isNotNull())
        .select("doc_key", "reference_date", "contract_key", "installment_no", "due_date", "paid_date",
                "amount_paid", "reported_at", "delivery_id", "_has_paid_date")
    )
    latest = latest_per_key(reports, ["doc_key", "reference_date", "contract_key", "installment_no"], PAYMENT_ORDER)
    in_12m = (F.col("due_date") >= F.add_months("reference_date", -12)) & (F.col("due_date") < F.col("reference_date"))
    recent = latest.filter(in_12m)
    late = F.col("paid_date").isNull() | (F.col("paid_date") > F.col("due_date"))
    pay_stats = recent.groupBy("doc_key", "reference_date").agg(
        F.count(F.lit(1)).alias("installments_12m"),
        F.count_if(late).alias("late_12m"),
        F.max(F.datediff("paid_date", "due_date")).cast("int").alias("max_days_late_12m"),
    )
    q = inquiries.dropDuplicates(["inquiry_id"]).withColumn("doc_key", doc_key("doc_number"))
    asked = (
        q.join(keys, "doc_key")
        .filter((F.col("asked_at") >= F.add_months("reference_date", -6).cast("timestamp_ntz")) & (F.col("asked_at") < r))
        .groupBy("doc_key", "reference_date")
        .agg(F.count_distinct("inquiry_id").alias("inquiries_6m"))
    )
    out = labels
    for src in (contract_stats, pay_stats, asked):
        out = out.join(src, ["doc_key", "reference_date"], "left")
    for c in ("contracts", "active_contracts", "providers", "installments_12m", "late_12m", "inquiries_6m"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    share = F.when(F.col("installments_12m") > 0, F.col("late_12m") / F.col("installments_12m"))
    return out.select(
        "doc_number", "contracts", "active_contracts", "providers", "total_limit", "installments_12m",
        "late_12m", share.cast("double").alias("late_share_12m"), "max_days_late_12m", "inquiries_6m",
        "defaulted_12m",
    )


def subject_risk_features(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Point-in-time credit features per labelled subject (gold.risk_features)."""
    feeds = Feeds(spark, tables_dir)
    out = risk_features(Bureau.from_feeds(feeds), feeds.table("default_flags"), feeds.table("inquiries"))
    lake = lakehouse_for(spark, lake, "risk")
    overwrite_table(out, lake.table("gold", "risk_features"))
    return spark.table(lake.table("gold", "risk_features"))


def _model_input(features: DataFrame) -> DataFrame:
    """Numeric inputs with NULLs imputed as 0 plus a flag per nullable feature."""
    out = features
    for c in FEATURES:
        out = out.withColumn(f"_f_{c}", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    for c in ("total_limit", "late_share_12m", "max_days_late_12m"):
        out = out.withColumn(f"_f_{c}_missing", F.col(c).isNull().cast("double"))
    out = out.withColumn("_f_log_limit", F.log1p(F.greatest(F.col("_f_total_limit"), F.lit(0.0))))
    return out


def _inputs() -> list[str]:
    return [f"_f_{c}" for c in FEATURES] + [
        f"_f_{c}_missing" for c in ("total_limit", "late_share_12m", "max_days_late_12m")
    ] + ["_f_log_limit"]


def split_of(doc_number: F.Column) -> F.Column:
    return F.when(F.substring(doc_number, -1, 1).isin(*HOLDOUT_DIGITS), "holdout").otherwise("train")


REG_PARAMS = [0.01, 0.1]


def train_default_model(features: DataFrame, seed: int = SEED) -> PipelineModel:
    """Fit scaler + logistic regression on the training split only.

    The regularization strength is chosen by 3-fold cross-validation (area
    under the ROC curve) within the training split; the holdout split is
    never seen while fitting or tuning.
    """
    data = _model_input(features).withColumn("split", split_of(F.col("doc_number")))
    train = data.filter(F.col("split") == "train").withColumn("label", F.col("defaulted_12m").cast("double")).cache()
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=_inputs(), outputCol="_raw_features"),
            StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True),
            lr,
        ]
    )
    search = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, REG_PARAMS).build(),
        evaluator=BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC"),
        numFolds=3,
        seed=seed,
        parallelism=2,
    )
    return search.fit(train).bestModel


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    data = _model_input(features).withColumn("split", split_of(F.col("doc_number")))
    scored = model.transform(data)
    return scored.select(
        "doc_number", "split",
        vector_to_array("probability")[1].alias("score"), "defaulted_12m",
    )


def default_risk_model(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None,
                       model_path: str | None = None) -> DataFrame:
    """Train a 12-month default model on the train split, save it, and score
    every labelled subject (gold.risk_scores)."""
    feeds = Feeds(spark, tables_dir)
    features = risk_features(Bureau.from_feeds(feeds), feeds.table("default_flags"), feeds.table("inquiries"))
    features = cut_lineage(features)  # few partitions, however many tasks made them
    model = train_default_model(features)
    model.write().save(model_path or scratch_dir(spark, "default-model"))
    scores = score(model, features).select("doc_number", "split", "score")
    lake = lakehouse_for(spark, lake, "risk")
    overwrite_table(scores, lake.table("gold", "risk_scores"))
    return spark.table(lake.table("gold", "risk_scores"))


def decile_table(scored: DataFrame) -> DataFrame:
    """Observed default rate and mean score per score decile (ascending)."""
    ranked = with_positions(scored, [F.col("score").asc(), F.col("doc_number").asc()])
    total = scored.count()
    decile = F.ceil(F.col("position") * 10 / F.lit(total)).cast("int")
    return ranked.withColumn("decile", decile).groupBy("decile").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.sum("defaulted_12m").cast("bigint").alias("defaults"),
        (F.sum("defaulted_12m") / F.count(F.lit(1))).alias("observed_rate"),
        F.avg("score").alias("mean_score"),
    )


def default_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discrimination and calibration by score decile on held-out subjects."""
    feeds = Feeds(spark, tables_dir)
    features = risk_features(Bureau.from_feeds(feeds), feeds.table("default_flags"), feeds.table("inquiries"))
    features = cut_lineage(features)  # few partitions, however many tasks made them
    model = train_default_model(features)
    holdout = score(model, features).filter(F.col("split") == "holdout")
    return decile_table(holdout)


# ---------------------------------------------------------------- equivalent SQL (DuckDB), checked by tests

RISK_FEATURES_SQL = BUREAU_SQL + """
, f AS (
  SELECT doc_number, reference_date, defaulted_12m, NULLIF(regexp_replace(doc_number, '[^0-9]', '', 'g'), '') AS doc_key
  FROM default_flags
), c AS (
  SELECT * FROM (
    SELECT f.doc_key, f.reference_date, t.contract_key, t.provider_id, t.status, t.credit_limit,
           ROW_NUMBER() OVER (PARTITION BY f.doc_key, f.reference_date, t.contract_key
                              ORDER BY t.revision DESC NULLS LAST, t.reported_at DESC, t.delivery_id DESC,
                                       t.provider_id, t.status, t.credit_limit) AS rn
    FROM (SELECT DISTINCT doc_key, reference_date FROM f WHERE doc_key IS NOT NULL) f
    JOIN c_typed t ON t.doc_key = f.doc_key AND t.reported_at < CAST(f.reference_date AS TIMESTAMP)
    WHERE t.status IN ('active', 'closed', 'written_off')) WHERE rn = 1
), cs AS (
  SELECT doc_key, reference_date, COUNT(*) AS contracts, COUNT(*) FILTER (WHERE status = 'active') AS active_contracts,
         COUNT(DISTINCT provider_id) AS providers,
         CAST(SUM(credit_limit) FILTER (WHERE status = 'active') AS DOUBLE) AS total_limit
  FROM c GROUP BY ALL
), p AS (
  SELECT * FROM (
    SELECT c.doc_key, c.reference_date, v.contract_key, v.installment_no, v.due_date, v.paid_date,
           ROW_NUMBER() OVER (PARTITION BY c.doc_key, c.reference_date, v.contract_key, v.installment_no
                              ORDER BY v.reported_at DESC, v.delivery_id DESC, (v.paid_date IS NOT NULL) DESC,
                                       v.amount_paid DESC NULLS LAST, v.due_date, v.paid_date) AS rn
    FROM c JOIN p_valid v ON v.contract_key = c.contract_key AND v.reported_at < CAST(c.reference_date AS TIMESTAMP))
  WHERE rn = 1
), ps AS (
  SELECT doc_key, reference_date, COUNT(*) AS installments_12m,
         COUNT(*) FILTER (WHERE paid_date IS NULL OR paid_date > due_date) AS late_12m,
         MAX(date_diff('day', due_date, paid_date)) AS max_days_late_12m
  FROM p WHERE due_date >= reference_date - INTERVAL 12 MONTH AND due_date < reference_date GROUP BY ALL
), q AS (
  SELECT f.doc_key, f.reference_date, COUNT(DISTINCT i.inquiry_id) AS inquiries_6m
  FROM (SELECT DISTINCT doc_key, reference_date FROM f WHERE doc_key IS NOT NULL) f
  JOIN (SELECT DISTINCT inquiry_id, NULLIF(regexp_replace(doc_number, '[^0-9]', '', 'g'), '') AS doc_key, asked_at
        FROM inquiries) i
    ON i.doc_key = f.doc_key AND i.asked_at >= CAST(f.reference_date - INTERVAL 6 MONTH AS TIMESTAMP)
   AND i.asked_at < CAST(f.reference_date AS TIMESTAMP)
  GROUP BY ALL
)
SELECT f.doc_number, COALESCE(cs.contracts, 0) AS contracts, COALESCE(cs.active_contracts, 0) AS active_contracts,
       COALESCE(cs.providers, 0) AS providers, cs.total_limit, COALESCE(ps.installments_12m, 0) AS installments_12m,
       COALESCE(ps.late_12m, 0) AS late_12m,
       CASE WHEN COALESCE(ps.installments_12m, 0) > 0 THEN ps.late_12m / ps.installments_12m END AS late_share_12m,
       CAST(ps.max_days_late_12m AS INTEGER) AS max_days_late_12m, COALESCE(q.inquiries_6m, 0) AS inquiries_6m,
       f.defaulted_12m
FROM f LEFT JOIN cs ON cs.doc_key = f.doc_key AND cs.reference_date = f.reference_date
LEFT JOIN ps ON ps.doc_key = f.doc_key AND ps.reference_date = f.reference_date
LEFT JOIN q ON q.doc_key = f.doc_key AND q.reference_date = f.reference_date
"""
