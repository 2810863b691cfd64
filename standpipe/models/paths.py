"""Nearest-neighbour search and clustering of countries by baseline coverage trajectory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import clamp
from standpipe.functions.classify import is_baseline
from standpipe.models.kmeans import cluster_points
from standpipe.operators.neighbours import find_nearest_neighbours
from standpipe.operators.series import collect_points
from standpipe.plans.measures import coverage
from standpipe.sources.tables import read_facts

TRAJECTORY_YEARS = (2020, 2030, 2040, 2050)


def build_baseline_trajectories(facts_df: DataFrame) -> DataFrame:
    """Build a baseline coverage vector for each access indicator and country (``name``).

    ``position`` holds the coverage in ``TRAJECTORY_YEARS``, clamped to [0, 100]. Trajectories
    missing any of those years are dropped.
    """
    return (
        coverage(facts_df.filter(is_baseline() & F.col("year").isin(*TRAJECTORY_YEARS)))
        .withColumn("coverage", clamp(F.col("coverage"), 0, 100))
        .groupBy("indicator", F.col("country").alias("name"))
        .agg(collect_points("coverage")["value"].alias("position"))
        .filter(F.size("position") == len(TRAJECTORY_YEARS))
    )


def find_peer_countries(facts_df: DataFrame, num_peers: int = 5) -> DataFrame:
    """Find each country's nearest neighbours by baseline trajectory, per access indicator."""
    neighbours_df = find_nearest_neighbours(
        build_baseline_trajectories(facts_df),
        ["indicator"],
        num_peers,
        len(TRAJECTORY_YEARS),
        100,
    )
    return neighbours_df.withColumnRenamed("name", "country")


def cluster_trajectories(facts_df: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Assign each baseline trajectory a cluster and centroid, numbered by ascending coverage."""
    clustered_df = cluster_points(
        build_baseline_trajectories(facts_df),
        "indicator",
        num_clusters,
        len(TRAJECTORY_YEARS),
    )
    country = F.col("name").alias("country")
    return clustered_df.select("indicator", country, "cluster", "centre", "distance")


def run_peer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest peers of each country in the fact store."""
    return find_peer_countries(read_facts(spark, data_dir))


def run_trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the countries in the fact store into five clusters by baseline trajectory."""
    return cluster_trajectories(read_facts(spark, data_dir))
