"""The raw zone as DataFrames of objects and of records.

An *object* is one landed file: ``landing_key``, its directory ``year``/``month``/``day``,
``landed_at`` and ``body``. The landing log may hold a key several times (retried or
repeated deliveries); storage keeps the latest write, so ``current_objects`` keeps the
row with the greatest ``landed_at`` per key. A *record* is one non-blank line of a
body; ``line_no`` counts every line from 1 so a record can always be traced back.

The same object DataFrame can be read from real files with ``read_raw_files``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.operators.joins import bounded_broadcast
from obslake.schemas import DIRECTORY_COLUMNS

OBJECT_COLUMNS = ("landing_key", "year", "month", "day", "landed_at", "body")

# Hadoop options that let the local file system read names holding ':' (ISO times).
COLON_SAFE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _pick_per_key(landings: DataFrame, order: Column, latest: bool) -> DataFrame:
    row = F.struct(*[F.col(c) for c in OBJECT_COLUMNS])
    pick = F.max_by(row, order) if latest else F.min_by(row, order)
    return landings.groupBy("landing_key").agg(pick.alias("o")).select(
        *[F.col("o")[c].alias(c) for c in OBJECT_COLUMNS]
    )


def current_objects(landings: DataFrame) -> DataFrame:
    """One object per distinct ``landing_key``: its row with the latest ``landed_at``.

    A single hash shuffle on the key; partial aggregation drops exact repeats map-side.
    """
    return _pick_per_key(landings, F.col("landed_at"), latest=True)


def newest_deliveries(landings: DataFrame) -> DataFrame:
    """The rows of a landing log whose key was not landed again later, repeated ones included.

    For questions to which repeats make no difference. Only keys and times are shuffled: the few
    outdated deliveries are looked up, not the bodies.
    """
    last = F.max("landed_at").over(Window.partitionBy("landing_key"))
    times = landings.select("landing_key", "landed_at").distinct().withColumn("last", last)
    return landings.join(bounded_broadcast(times.where("landed_at < last").select("landing_key", "landed_at")), ["landing_key", "landed_at"], "left_anti")


def first_objects(landings: DataFrame) -> DataFrame:
    """One object per key: its earliest-landed row (what a reader of arrivals sees)."""
    return _pick_per_key(landings, F.col("landed_at"), latest=False)


def in_date_range(first_day: str, last_day: str):
    """Directory-date filter whose column bounds reach the scan as pushed filters.

    Zero-padded directory strings order like dates, so the widest shared prefix of the
    two days (year, then month, then day) becomes plain column comparisons.
    """
    (y1, m1, d1), (y2, m2, d2) = first_day.split("-"), last_day.split("-")
    cond = F.col("year").between(y1, y2)
    if y1 == y2:
        cond = cond & F.col("month").between(m1, m2)
        if m1 == m2:
            cond = cond & F.col("day").between(d1, d2)
    d = F.concat_ws("-", "year", "month", "day")
    return cond & d.between(first_day, last_day)


def on_days(days: Iterable[tuple]) -> Column:
    """Filter for rows in these directories, null ones included; it needs no data, so other partitions are not read."""
    name = F.concat_ws("/", *[F.coalesce(c, F.lit("")) for c in DIRECTORY_COLUMNS])
    return name.isin(["/".join(v or "" for v in day) for day in days])


def records(objects: DataFrame, keep: tuple[str, ...] = ("landing_key", "year", "month", "day", "landed_at")) -> DataFrame:
    """One row per non-blank line of each body, split at line feeds, with ``line_no``."""
    lines = objects.select(
        *[F.col(c) for c in keep],
        F.posexplode(F.split(F.col("body"), "\n", -1)).alias("pos", "line"),
    )
    return lines.where(F.col("line").rlike(r"\S")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def read_raw_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read a raw zone of files as objects (one file = one object).

    ``landing_key`` is the file path from the zone's own folder name down (for a zone
    at ``.../raw`` keys read ``raw/year=.../x.json``); ``landed_at`` is the file
    modification time; ``year``, ``month``, ``day`` are the directory values as written,
    zero padding kept. File names may hold ':' on the local file system.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    for k, v in COLON_SAFE_OPTIONS.items():
        reader = reader.option(k, v)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    zone = path.rstrip("/").rsplit("/", 1)[-1]
    rel = F.regexp_extract(F.col("path"), "/" + zone + r"/(.*)$", 1)
    return files.select(
        F.concat(F.lit(zone + "/"), rel).alias("landing_key"),
        *[F.regexp_extract(F.col("path"), "/" + c + r"=([^/]*)/", 1).alias(c) for c in ("year", "month", "day")],
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )


def key_file_name(key: Column) -> Column:
    """The file name part of a landing key."""
    return F.regexp_extract(key, r"([^/]*)$", 1)
