"""Load-shape models: clusters of similar meters, segment-group prediction and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlab.plans import demand as D
from meterlab.plans import meters as M
from meterlab.plans import neighbours as N
from meterlab.plans import readings as R
from meterlab.plans import shapes as Sh
from meterlab.plans import weather as Wp
from meterlab.sources.storage import checkpointed
from meterlab.sources.tables import read_households, read_readings, read_weather_hourly


def _shapes(spark: SparkSession, root: str) -> DataFrame:
    return Sh.load_shapes(R.grid_readings(read_readings(spark, root)))


def meter_load_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of meters with similar daily load shapes (k-means until settled)."""
    return Sh.meter_load_clusters(Sh.robust_profiles(R.grid_readings(read_readings(spark, root))))


def segment_group_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted segment group of every metered household, trained on labelled non-test meters."""
    features = Sh.robust_features(R.grid_readings(read_readings(spark, root)))
    return Sh.segment_group_classifier(features, read_households(spark, root))


def next_day_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy forecasts for June 2014 from each meter's own earlier days."""
    return Sh.next_day_forecast(M.daily_usage(R.grid_readings(read_readings(spark, root))))


def similar_meters(spark: SparkSession, root: str) -> DataFrame:
    """For each meter, the five meters with the most similar average daily load shape."""
    return N.similar_meters(_shapes(spark, root))


def hourly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Demand of the average household for each hour of the next day, April to June 2014."""
    demand = checkpointed(D.hourly_demand(M.hourly_usage(R.grid_readings(read_readings(spark, root)))))
    return D.hourly_demand_forecast(demand, Wp.weather_dedup(read_weather_hourly(spark, root)))
