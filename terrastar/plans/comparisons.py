"""Jobs that compare countries and series, and find the series worth analysing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrastar.operators import metadata
from terrastar.operators.levels import level_breaks
from terrastar.operators.peers import aggregate_by_method, nearest_peers
from terrastar.sources.raw import read_raw


def peer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every country, the five whose development indicators are most alike."""
    return nearest_peers(read_raw(spark, data_dir, "indicators_raw"), read_raw(spark, data_dir, "countries_raw"))


def region_aggregates_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator per region and year, combined as its metadata prescribes."""
    return aggregate_by_method(*[read_raw(spark, data_dir, name) for name in
                                 ("indicators_raw", "series_raw", "countries_raw", "population_raw")])


def indicator_level_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year in which each area's indicator jumps to another level."""
    return level_breaks(read_raw(spark, data_dir, "indicators_raw"))


def search_series(spark: SparkSession, data_dir: str, query: str = "carbon emission") -> DataFrame:
    """Series whose metadata hold a word of ``query``, with a relevance score."""
    return metadata.search_series(read_raw(spark, data_dir, "series_raw"), query)
