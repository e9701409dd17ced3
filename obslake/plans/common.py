"""Shared building blocks of the jobs: the raw zone's observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obslake.operators.flatten import current_observations
from obslake.schemas import WEATHER
from obslake.sources.tables import landings


def raw_observations(
    spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = (), mapping: dict[str, str] = WEATHER
) -> DataFrame:
    """Flattened observations of the raw zone, one per record, plus ``keep`` columns."""
    return current_observations(landings(spark, tables_dir), mapping, keep)
