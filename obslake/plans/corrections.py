"""Changes to a processed zone as a whole: corrections of raw objects, and the move of an old zone to date partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.functions.timefmt import date_dirs, parse_instant
from obslake.operators.flatten import current_values, observed
from obslake.plans.catalog import listed_days, register_table
from obslake.plans.refresh import PROCESSED, empty_days
from obslake.schemas import DIRECTORY_COLUMNS, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, PROCESSED_SCHEMA
from obslake.session import ensure_utc, run_folder
from obslake.sources.lake import read_zone, write_partitioned
from obslake.sources.raw_zone import on_days

# A processed zone whose rows name the object that they came from, so that they can be replaced.
KEYED_SCHEMA = T.StructType([*OBSERVATION_SCHEMA.fields, T.StructField("landing_key", T.StringType())])
KEYED = ["landing_key", *DIRECTORY_COLUMNS, *OBSERVATION_COLUMNS]


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apply_corrections(spark: SparkSession, zone_path: str, landing_log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace the observations of corrected raw objects in a processed zone, and return what changed.

    ``corrections`` are further deliveries of objects of ``landing_log``, or new ones. An object's newest
    delivery counts, a correction at equal times. The zone has ``landing_key`` (``KEYED_SCHEMA``). One row for each
    observation that was ``removed`` or ``added``; equal ones before and after cancel out one by one.
    Only days with changes are written again. A second run finds nothing to change.
    """
    ensure_utc(spark)
    keys = corrections.select("landing_key").distinct()
    deliveries = landing_log.join(keys, "landing_key", "left_semi").withColumn("correction", F.lit(False)).unionByName(corrections.withColumn("correction", F.lit(True)))
    newest = F.struct("landed_at", "correction")
    after = _stored(current_values(deliveries, observed, ("landing_key", *DIRECTORY_COLUMNS), newest).select(*KEYED), "corrected")
    zone = read_zone(spark, zone_path, KEYED_SCHEMA).select(*KEYED)
    before = zone.where(on_days(listed_days(deliveries))).join(keys, "landing_key", "left_semi")
    sides = after.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1)))
    unpaired = sides.groupBy(*KEYED).agg(F.sum("n").cast("int").alias("n")).where("n != 0")
    change = F.when(F.col("n") > 0, "added").otherwise("removed")
    changes = _stored(unpaired.select(F.explode(F.array_repeat(change, F.abs("n"))).alias("change"), *KEYED), "corrections")
    if days := listed_days(changes):
        others = zone.where(on_days(days)).join(keys, "landing_key", "left_anti")
        rows = _stored(others.unionByName(after.where(on_days(days))), "corrected-days")
        write_partitioned(rows, zone_path)
        if emptied := set(days) - set(listed_days(rows)):
            empty_days(spark, zone_path, list(emptied))
    return changes


def migrate_zone(spark: SparkSession, old_path: str, new_path: str, table: str) -> DataFrame:
    """Write each distinct observation of an old processed zone once, under the UTC date of its instant, and register ``table``.

    Returns year, month, day (null where ``ingested_at`` is missing or unreadable), rows_before and
    rows_after of each partition. The old zone may have partitions or not, and stays as it is.
    """
    ensure_utc(spark)
    if old_path.rstrip("/") == new_path.rstrip("/"):
        raise ValueError("the new zone needs a folder of its own")
    old = spark.read.schema(OBSERVATION_SCHEMA).parquet(old_path).select(*OBSERVATION_COLUMNS)
    dirs = dict(zip(DIRECTORY_COLUMNS, date_dirs(parse_instant(F.col("ingested_at")))))
    distinct = _stored(old.groupBy(*OBSERVATION_COLUMNS).agg(F.count("*").alias("copies")).withColumns(dirs), "distinct-observations")
    write_partitioned(distinct.select(*PROCESSED), new_path)
    register_table(spark, table, PROCESSED_SCHEMA, "parquet", new_path)
    return distinct.groupBy(*DIRECTORY_COLUMNS).agg(F.sum("copies").alias("rows_before"), F.count("*").alias("rows_after"))
