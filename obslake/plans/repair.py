"""Compare the processed zone with the raw zone and rebuild only the days that differ."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.operators.flatten import current_observations
from obslake.operators.joins import bounded_broadcast
from obslake.plans.refresh import PROCESSED, empty_days
from obslake.schemas import DIRECTORY_COLUMNS, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from obslake.session import ensure_utc, run_folder
from obslake.sources.lake import read_zone, write_partitioned

DIRS = list(DIRECTORY_COLUMNS)


def _of_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """The rows of these days, null directories included."""
    named = days.select(*[F.col(c).alias("day_" + c) for c in DIRS])
    same = [rows[c].eqNullSafe(named["day_" + c]) for c in DIRS]
    return rows.join(bounded_broadcast(named), same, "left_semi")


def differing_days(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Days on which two sets of observations differ, repeats counted: rows of each, and those without a partner.

    Sums of row hashes tell which days agree, whatever the order of their rows. Only the
    others are compared row by row.
    """
    both = raw.select(*PROCESSED, F.lit(1).alias("side")).unionByName(processed.select(*PROCESSED, F.lit(-1).alias("side")))
    sums = [F.sum(F.xxhash64(F.lit(seed), *OBSERVATION_COLUMNS).cast("decimal(20,0)") * F.col("side")) for seed in (1, 2)]
    days = both.groupBy(*DIRS).agg(F.sum("side").alias("more"), sums[0].alias("a"), sums[1].alias("b")).where("more != 0 or a != 0 or b != 0")
    kinds = _of_days(both, days).groupBy(*PROCESSED).agg(F.count_if(F.col("side") > 0).alias("raw"), F.count_if(F.col("side") < 0).alias("processed"))
    spare = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0))).cast("long")
    return kinds.groupBy(*DIRS).agg(
        F.sum("raw").alias("raw_rows"), F.sum("processed").alias("processed_rows"), spare("raw", "processed").alias("missing"), spare("processed", "raw").alias("surplus")
    )


def repair_zone(spark: SparkSession, landing_log: DataFrame, zone_path: str) -> DataFrame:
    """Replace each day of a processed zone that is not what the raw zone's objects give; report these days.

    Returns year, month, day, raw_rows and processed_rows (before the repair), missing and surplus
    (observations that only the raw or only the processed zone had). Days that agree keep their
    files. A day without raw observations is emptied. On a repaired zone there is nothing to report.
    """
    ensure_utc(spark)
    store, report = run_folder(spark, "observations"), run_folder(spark, "zone-repair")
    current_observations(landing_log, keep=DIRECTORY_COLUMNS).select(*PROCESSED).write.parquet(store)
    raw = spark.read.parquet(store)
    try:
        processed = read_zone(spark, zone_path, OBSERVATION_SCHEMA)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        processed = raw.limit(0)
    differing_days(raw, processed).write.parquet(report)
    days = spark.read.parquet(report)
    write_partitioned(_of_days(raw, days.where("raw_rows > 0")), zone_path)
    if gone := [tuple(r) for r in days.where("raw_rows = 0").select(*DIRS).collect()]:
        empty_days(spark, zone_path, gone)
    return days
