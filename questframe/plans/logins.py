"""Geospatial queries on player login locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, floor, left, lit

from questframe.operators.ordering import drop_copies
from questframe.scratch import checkpoint
from questframe.sources.tables import write_output, read_table
from questframe.spatial.dbscan import count_clusters, geo_dbscan
from questframe.spatial.geocoding import with_containing_shape, with_nearest_place
from questframe.spatial.sphere import parse_coordinates

LOGIN_ID = "login_id"
POSTCODE_LENGTH = 5


def geo_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each login with its time zone and the address of the nearest place within 25 km."""
    logins = checkpoint(_load_logins(spark, data_dir).select(LOGIN_ID, "lat", "lon"))
    geocoded_df = with_nearest_place(
        logins, read_table(spark, data_dir, "gazetteer"), LOGIN_ID
    )
    enriched_df = with_containing_shape(
        geocoded_df, read_table(spark, data_dir, "zone_shapes"), LOGIN_ID, "time_zone"
    )
    postcode = left("postcode", lit(POSTCODE_LENGTH)).alias("postcode")
    return enriched_df.select(
        LOGIN_ID, "lat", "lon", "building_type", postcode, "city", "state", "time_zone"
    )


def login_map_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins and distinct accounts per one-degree grid cell in the western hemisphere."""
    western_logins = _load_logins(spark, data_dir).filter(col("lon") < 0)
    cell_keys = [
        floor(axis).cast("int").alias(f"{axis}_cell") for axis in ("lat", "lon")
    ]
    return western_logins.groupBy(*cell_keys).agg(
        count("*").alias("logins"), count_distinct("account_id").alias("accounts")
    )


def dbscan_logins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster login locations with DBSCAN and return each login's cluster and role.

    Also writes the cluster and noise counts.
    """
    clustered_df = write_output(
        geo_dbscan(_load_logins(spark, data_dir), LOGIN_ID), output, "login_clusters"
    )
    write_output(count_clusters(clustered_df), output, "login_cluster_counts")
    return clustered_df


def _load_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_copies(
        parse_coordinates(read_table(spark, data_dir, "login_points")), LOGIN_ID
    )
