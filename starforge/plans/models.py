"""Models trained on the star: fraud scoring of chargebacks, and a payment
volume forecast. Both are Spark jobs end to end: features are DataFrame
expressions and aggregates, the classifier is Spark MLlib."""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.codes import CURRENCY_CODEBOOK, GATEWAY_CODEBOOK, METHOD_CODEBOOK, encode
from starforge.functions.dates import compact_date, compact_date_with_sentinel
from starforge.operators import matching
from starforge.plans import star
from starforge.plans.matching import matching_inputs
from starforge.session import materialize, scratch_path, store

# Chargebacks notified before this day train the model; later ones are scored.
SCORING_FROM = 20230701

FEATURES = ["log_amount", "amount_missing", "notify_lag", "notify_missing", "debit_lag", "debit_pending",
            "debit_missing", "currency", "paid_weekday", "paid_month", "customer_chargebacks",
            "customer_payments", "match_full", "match_partial", "amount_ratio", "payment_gateway",
            "payment_method", "payment_log_amount"]


def fraud_features(w: star.Warehouse) -> DataFrame:
    """One row per accepted chargeback flagged 'Y' or 'N': chargebacks_id,
    notification_date, label (1.0 for 'Y') and the feature columns.

    Customer features count rows per token over all accepted chargebacks and
    payments, never labels, so no label of a scored row leaks into features.
    """
    pay, cb = matching_inputs(w, ["gateway_code", "payment_method"], ["notification_date", "debit_date", "is_fraud"])
    matched = matching.chargeback_match(pay, cb)
    paid, notified = compact_date("payment_date"), compact_date("notification_date")
    debited = compact_date_with_sentinel("debit_date")
    per_token_cb = cb.where(F.col("token_customer").isNotNull()).groupBy("token_customer") \
        .agg(F.count(F.lit(1)).alias("customer_chargebacks"))
    per_token_pay = pay.where(F.col("token_customer").isNotNull()).groupBy("token_customer") \
        .agg(F.count(F.lit(1)).alias("customer_payments"))
    payment_side = pay.select("payment_id", F.col("amount").alias("payment_amount"),
                              encode("gateway_code", GATEWAY_CODEBOOK).alias("_gw"),
                              encode("payment_method", METHOD_CODEBOOK).alias("_pm"))
    rows = (cb.where(F.col("is_fraud").isin("Y", "N"))
            .join(matched, "chargebacks_id", "left")
            .join(payment_side, "payment_id", "left")
            .join(per_token_cb, "token_customer", "left")
            .join(per_token_pay, "token_customer", "left"))
    a = F.col("amount")
    return rows.select(
        "chargebacks_id", "notification_date",
        (F.col("is_fraud") == "Y").cast("double").alias("label"),
        F.coalesce(F.log1p(F.abs(a)), F.lit(-1.0)).alias("log_amount"),
        a.isNull().cast("double").alias("amount_missing"),
        F.coalesce(F.datediff(notified, paid), F.lit(-1)).cast("double").alias("notify_lag"),
        notified.isNull().cast("double").alias("notify_missing"),
        F.coalesce(F.when(F.col("debit_date") != 0, F.datediff(debited, notified)), F.lit(-1)).cast("double")
        .alias("debit_lag"),
        (F.col("debit_date") == 0).cast("double").alias("debit_pending"),
        F.col("debit_date").isNull().cast("double").alias("debit_missing"),
        F.coalesce(encode("currency_code", CURRENCY_CODEBOOK), F.lit(0)).cast("double").alias("currency"),
        F.coalesce(F.dayofweek(paid), F.lit(0)).cast("double").alias("paid_weekday"),
        F.coalesce(F.month(paid), F.lit(0)).cast("double").alias("paid_month"),
        F.coalesce("customer_chargebacks", F.lit(0)).cast("double").alias("customer_chargebacks"),
        F.coalesce("customer_payments", F.lit(0)).cast("double").alias("customer_payments"),
        (F.col("match_kind") == "full").cast("double").alias("match_full"),
        (F.col("match_kind") == "partial").cast("double").alias("match_partial"),
        F.coalesce(F.try_divide(a, F.col("payment_amount")), F.lit(-1.0)).alias("amount_ratio"),
        F.coalesce("_gw", F.lit(0)).cast("double").alias("payment_gateway"),
        F.coalesce("_pm", F.lit(0)).cast("double").alias("payment_method"),
        F.coalesce(F.log1p(F.abs("payment_amount")), F.lit(-1.0)).alias("payment_log_amount"),
    ).fillna(0.0, subset=FEATURES)


def train_fraud_model(features: DataFrame, model_path: str, seed: int = 7) -> PipelineModel:
    """Fit gradient-boosted trees on the training rows (notified before
    :data:`SCORING_FROM`, or not notified) and save the model, with its
    feature list, at ``model_path``."""
    train = features.where(F.col("notification_date").isNull()
                           | (F.col("notification_date") < SCORING_FROM))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=4,
                        stepSize=0.1, subsamplingRate=0.8, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    model.save(model_path)
    spark = features.sparkSession
    spark.createDataFrame([(json.dumps(FEATURES), SCORING_FROM)], "features string, scoring_from int") \
        .write.json(os.path.join(model_path, "feature_list"))
    return model


def score_chargebacks(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Fraud score in [0, 1] for chargebacks notified on or after
    :data:`SCORING_FROM`; labels are not read."""
    scored = features.where(F.col("notification_date") >= SCORING_FROM).drop("label")
    return (model.transform(scored)
            .select("chargebacks_id", vector_to_array("probability")[1].alias("score")))


def fraud_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on earlier chargebacks, save the model, score later ones."""
    w = star.read_warehouse(spark, tables_dir)
    features = store(fraud_features(w))
    model = train_fraud_model(features, scratch_path(spark, "fraud-model"))
    return score_chargebacks(model, features)


def payment_volume_forecast(spark: SparkSession, tables_dir: str, horizon_days: int = 28,
                            season_half_life: int = 56, level_half_life: int = 14) -> DataFrame:
    """Daily payment counts per currency key for the ``horizon_days`` after
    the last payment day of the payments fact.

    Each future day gets the mean count of its weekday, scaled by the trend, the
    ratio of the recent level to the long-run level. All means run over the whole
    history with weights that halve every so many days, the recent level's
    sooner. The band is two standard deviations of that weekday's counts. Days
    without payments count as zero, from the first day of the fact on.
    """
    p = star.dated_payments(star.read_warehouse(spark, tables_dir))
    # A few rows per day, read once by everything below.
    daily = materialize(p.where(F.col("fecha") > F.lit("1900-01-01").cast("date"))
                        .groupBy("currency_code", "fecha").agg(F.count(F.lit(1)).alias("n")))
    first_day, last_day = daily.select(F.min("fecha")).scalar(), daily.select(F.max("fecha")).scalar()
    calendar = (daily.select("currency_code").distinct()
                .select("currency_code", last_day.alias("last_day"),
                        F.explode(F.sequence(first_day, last_day)).alias("fecha")))
    same = calendar["currency_code"].eqNullSafe(daily["currency_code"]) & (calendar["fecha"] == daily["fecha"])
    age = F.datediff("last_day", calendar["fecha"])
    dense = (calendar.join(daily, same, "left")
             .select(calendar["currency_code"], "last_day", calendar["fecha"],
                     F.coalesce("n", F.lit(0)).alias("n"),
                     F.pow(F.lit(0.5), age / season_half_life).alias("slow"),
                     F.pow(F.lit(0.5), age / level_half_life).alias("fast")))
    mean = F.sum(F.col("n") * F.col("slow")) / F.sum("slow")
    per_weekday = (dense.groupBy("currency_code", F.dayofweek("fecha").alias("weekday"))
                   .agg(mean.alias("mean"), F.sqrt(F.greatest(F.lit(0.0), F.sum(
                       F.col("n") * F.col("n") * F.col("slow")) / F.sum("slow") - mean * mean)).alias("sd")))
    trend = (dense.groupBy("currency_code", "last_day")
             .agg((F.sum(F.col("n") * F.col("fast")) / F.sum("fast") / mean).alias("trend")))
    future = trend.select("currency_code", "trend",
                          F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days)))
                          .alias("fecha"))
    return (future.join(per_weekday, (future["currency_code"].eqNullSafe(per_weekday["currency_code"]))
                        & (F.dayofweek(future["fecha"]) == per_weekday["weekday"]))
            .select(future["currency_code"], "fecha",
                    (F.col("mean") * F.col("trend")).alias("forecast_payments"),
                    F.greatest(F.lit(0.0), F.col("mean") * F.col("trend") - 2 * F.col("sd")).alias("lower"),
                    (F.col("mean") * F.col("trend") + 2 * F.col("sd")).alias("upper")))
