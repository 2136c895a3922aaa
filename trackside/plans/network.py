"""Queries on the stop network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trackside.operators import network
from trackside.sources.tables import read_input

HUB_PLATFORMS = ("H06N", "H06S")


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run time and delay gain between adjacent stops."""
    return network.compute_segment_times(read_input(spark, data_dir, "stop_updates"))


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the rail network from the stop sequences in trip updates."""
    return network.find_connected_networks(read_input(spark, data_dir, "stop_updates"))


def hub_travel_times(
    spark: SparkSession, data_dir: str, hubs: Sequence[str] = HUB_PLATFORMS
) -> DataFrame:
    """Compute the shortest travel time from the hub platforms to every reachable stop."""
    return network.compute_travel_times(
        read_input(spark, data_dir, "stop_updates"), hubs
    )


def delay_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late trains that followed each other through shared stops, and identify which was late first."""
    return network.find_delay_cascades(read_input(spark, data_dir, "stop_updates"))
