"""Prediction, clustering and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.operators import models
from ontime.operators.cleaning import clean_flights, keep_valid
from ontime.plans import inputs


def late_after_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict at departure, with its delay known, whether a flight arrives
    late: train on all dates but the latest fifth and score the flights of
    those.  With fewer than five dates no flight is scored.
    """
    feats = models.schedule_features(keep_valid(inputs.flights(spark, data_dir)))
    # One value per calendar day: a bounded list.
    days = sorted(r.fl_date for r in feats.select("fl_date").distinct().collect())
    split = days[-(len(days) // 5)] if len(days) >= 5 else None
    if split is None:
        return models.unscored(feats)
    model = models.train_delay_classifier(feats.where(F.col("fl_date") < split))
    return models.score(model, feats.where(F.col("fl_date") >= split))


def route_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier routes clustered by their month-of-year delay profile."""
    profiles = models.route_month_profiles(clean_flights(inputs.flights(spark, data_dir)))
    return models.cluster_profiles(profiles)


def sampled_carrier_delay_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier monthly mean delay estimated from a 10% sample of flights."""
    return models.sampled_mean_estimate(clean_flights(inputs.flights(spark, data_dir)), fraction=0.1)
