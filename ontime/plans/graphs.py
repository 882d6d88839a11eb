"""Network analyses of the operated flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.operators import graph
from ontime.operators.cleaning import keep_valid
from ontime.operators.joins import lookup
from ontime.plans import inputs

HUB_AIRPORT = 12892


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary rank of each airport for a traveller following flights."""
    edges = graph.weighted_edges(keep_valid(inputs.flights(spark, data_dir)))
    ranks = graph.pagerank(edges).select(F.col("node").cast("int").alias("airport_id"), "rank")
    return lookup(ranks, inputs.airports(spark, data_dir), "airport_id", "airport")


def airport_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports grouped into networks linked by operated flights."""
    edges = graph.weighted_edges(keep_valid(inputs.flights(spark, data_dir)))
    comp = graph.connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").cast("int").alias("airport_id"),
        F.col("component").cast("int").alias("component_id"),
        "component_size",
    )


def hub_reachability(spark: SparkSession, data_dir: str, hub: int = HUB_AIRPORT) -> DataFrame:
    """Fewest legs from the hub to every airport, per year."""
    valid = keep_valid(inputs.flights(spark, data_dir)).where(F.col("cancelled") == 0)
    links = valid.select(
        F.col("year").alias("g"), F.col("origin_airport_id").alias("src"), F.col("dest_airport_id").alias("dst")
    )
    present = (
        links.where((F.col("src") == hub) | (F.col("dst") == hub)).select("g").distinct().withColumn("node", F.lit(hub))
    )
    levels = graph.bfs_levels(links, present)
    return levels.select(
        F.col("g").cast("int").alias("year"), F.col("node").cast("int").alias("airport_id"), F.col("legs").cast("int")
    )
