"""Fraud model quality on held-out chargebacks; forecast against a brute-force
computation of its rule."""

import json
import os

import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starforge.plans import models, star
from starforge.plans.warehouse_sql import WAREHOUSE_ROWS_SQL
from tests.compare import duck


def test_fraud_model_auc_and_saved_features(spark, sf001, scratch):
    w = star.read_warehouse(spark, sf001)
    features = models.fraud_features(w).cache()
    path = os.path.join(scratch, "model")
    model = models.train_fraud_model(features, path)
    scores = models.score_chargebacks(model, features)
    labels = star.accepted_chargebacks(w).select(
        "chargebacks_id", (F.col("is_fraud") == "Y").cast("double").alias("label"),
        "notification_date", "is_fraud")
    joined = scores.join(labels, "chargebacks_id")
    assert joined.where("notification_date < 20230701 OR is_fraud NOT IN ('Y', 'N')").count() == 0
    assert joined.where("score < 0 OR score > 1").count() == 0
    expected = labels.where("notification_date >= 20230701 AND is_fraud IN ('Y', 'N')").count()
    assert scores.count() == expected == scores.select("chargebacks_id").distinct().count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.60, auc
    saved = spark.read.json(os.path.join(path, "feature_list")).first()
    assert json.loads(saved.features) == models.FEATURES and saved.scoring_from == 20230701
    assert os.path.isdir(os.path.join(path, "stages"))


def test_forecast_follows_its_rule(spark, sf001):
    got = models.payment_volume_forecast(spark, sf001).toPandas()
    daily = duck(sf001).sql(WAREHOUSE_ROWS_SQL + """
        SELECT currency_code, fecha, count(*) n FROM dated_payments
        WHERE fecha > DATE '1900-01-01' GROUP BY 1, 2""").df()
    daily["fecha"] = pd.to_datetime(daily["fecha"])
    daily["currency_code"] = daily["currency_code"].astype("float").fillna(-1)
    last = daily["fecha"].max()
    got["currency_code"] = got["currency_code"].astype("float").fillna(-1)
    days = pd.date_range(daily["fecha"].min(), last)
    age = (last - days).days.to_numpy()
    slow, fast = 0.5 ** (age / 56), 0.5 ** (age / 14)
    for cur, g in daily.groupby("currency_code"):
        n = g.set_index("fecha")["n"].reindex(days, fill_value=0).to_numpy()
        trend = ((n * fast).sum() / fast.sum()) / ((n * slow).sum() / slow.sum())
        mine = got[got["currency_code"] == cur].set_index("fecha")
        assert len(mine) == 28
        for day, row in mine.iterrows():
            same = days.dayofweek == pd.Timestamp(day).dayofweek
            mean = (n[same] * slow[same]).sum() / slow[same].sum()
            assert abs(row["forecast_payments"] - mean * trend) < 1e-6
            assert row["lower"] <= row["forecast_payments"] <= row["upper"]
