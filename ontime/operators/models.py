"""Learning and estimation on flights with Spark MLlib and sampling.

Models train with MLlib's distributed optimisers (tree-aggregated
gradients for logistic regression, distributed Lloyd iterations for
k-means), so the data never leaves the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.operators.cleaning import FLIGHT_DATE, completed_flights

LATE_MINUTES = 15.0

# Features known when the aircraft leaves the gate: the schedule (carrier,
# route, calendar, distance) and the departure delay.
CATEGORICAL_FEATURES = ["op_unique_carrier", "origin_airport_id", "dest_airport_id", "month", "day_of_week"]
NUMERIC_FEATURES = ["distance", "dep_delay_new"]


def schedule_features(valid: DataFrame) -> DataFrame:
    """Completed flights with a 0/1 ``label`` (arrived 15+ minutes late) and
    their features at departure; the weekday comes from the parsed date."""
    return completed_flights(valid).select(
        "year",
        "month",
        F.col(FLIGHT_DATE).alias("fl_date"),
        "op_unique_carrier",
        F.col("origin_airport_id").cast("string").alias("origin_airport_id"),
        F.col("dest_airport_id").cast("string").alias("dest_airport_id"),
        (F.weekday(FLIGHT_DATE) + 1).cast("string").alias("day_of_week"),
        F.coalesce(F.col("distance").cast("double"), F.lit(0.0)).alias("distance"),
        F.coalesce(F.nanvl(F.col("dep_delay_new").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("dep_delay_new"),
        F.when(F.col("arr_delay_new") >= LATE_MINUTES, 1.0).otherwise(0.0).alias("label"),
    ).withColumn("month", F.col("month").cast("string"))


def train_delay_classifier(train: DataFrame, num_features: int = 1 << 14, reg: float = 0.01):
    """Fit hashed one-hot schedule features + logistic regression.

    Each pass of the fit reads all rows from memory, so they are first dealt
    into parts of even size, whatever the files they come from.
    """
    hasher = FeatureHasher(
        inputCols=CATEGORICAL_FEATURES + NUMERIC_FEATURES,
        categoricalCols=CATEGORICAL_FEATURES,
        outputCol="features",
        numFeatures=num_features,
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    needed = train.select(*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "label")
    return Pipeline(stages=[hasher, lr]).fit(needed.hint("rebalance"))


def score(model, flights: DataFrame) -> DataFrame:
    """Late-arrival probability and 0/1 prediction for each flight."""
    return _scored(model.transform(flights), vector_to_array("probability")[1], F.col("prediction"))


def unscored(flights: DataFrame) -> DataFrame:
    """The empty result of :func:`score`, for when no model can be trained."""
    return _scored(flights.where("false"), F.lit(None).cast("double"), F.lit(None))


def _scored(flights: DataFrame, probability: Column, prediction: Column) -> DataFrame:
    return flights.select(
        "year",
        F.col("month").cast("int").alias("month"),
        "fl_date",
        "op_unique_carrier",
        F.col("origin_airport_id").cast("int").alias("origin_airport_id"),
        F.col("dest_airport_id").cast("int").alias("dest_airport_id"),
        F.col("label").cast("int").alias("late"),
        probability.alias("late_probability"),
        prediction.cast("int").alias("predicted_late"),
    )


def route_month_profiles(clean: DataFrame) -> DataFrame:
    """Per carrier route: mean arrival delay in each calendar month (1-12)
    pooled over years, months without flights filled with the route mean."""
    arr = F.col("arr_delay_new").cast("double")
    keys = ["op_unique_carrier", "origin_airport_id", "dest_airport_id"]
    # One partially aggregated pass: a conditional mean per calendar month.
    monthly = [F.avg(F.when(F.col("month") == m, arr)).alias(f"__m{m}") for m in range(1, 13)]
    prof = (
        clean.where(F.col("month").between(1, 12))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("flights"), F.avg(arr).alias("route_avg"), *monthly)
    )
    cols = [F.coalesce(F.col(f"__m{m}"), F.col("route_avg")).alias(f"m{m:02d}") for m in range(1, 13)]
    return prof.select(*keys, "flights", "route_avg", *cols)


def cluster_profiles(profiles: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """k-means on standardised monthly profiles; adds ``cluster``."""
    month_cols = [f"m{m:02d}" for m in range(1, 13)]
    assembler = VectorAssembler(inputCols=month_cols, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50)
    model = Pipeline(stages=[assembler, scaler, km]).fit(profiles)
    return model.transform(profiles).drop("raw", "features").withColumn("cluster", F.col("cluster").cast("int"))


def sampled_mean_estimate(clean: DataFrame, fraction: float = 0.1, seed: int = 11) -> DataFrame:
    """Each carrier's monthly mean arrival delay estimated from a Bernoulli
    sample of flights, with its standard error and a 95% interval.

    Each row is kept when a seeded hash of its values, read as a uniform
    number in [0, 1), falls below ``fraction``: the sample is the same
    however the rows are partitioned, and a recomputed partition after an
    executor loss keeps the same rows.
    """
    arr = F.col("arr_delay_new").cast("double")
    uniform = F.shiftrightunsigned(F.xxhash64(*clean.columns, F.lit(seed)), 11) / float(1 << 53)
    sample = clean.where(F.col("op_unique_carrier").isNotNull() & (uniform < fraction))
    est = sample.groupBy("op_unique_carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("sampled_flights"),
        F.avg(arr).alias("est_avg_arr_delay"),
        F.stddev_samp(arr).alias("__sd"),
    )
    se = F.col("__sd") / F.sqrt(F.col("sampled_flights"))
    return est.select(
        "op_unique_carrier",
        "year",
        "month",
        "sampled_flights",
        F.lit(fraction).alias("sample_fraction"),
        "est_avg_arr_delay",
        se.alias("std_error"),
        (F.col("est_avg_arr_delay") - 1.96 * se).alias("ci_low"),
        (F.col("est_avg_arr_delay") + 1.96 * se).alias("ci_high"),
    )
