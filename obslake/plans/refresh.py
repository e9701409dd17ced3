"""Refresh jobs: raw zone → flattened observations → partitioned Parquet → catalog.

``refresh`` is the batch job. It reads the raw zone's records, parses them with the
declared envelope schema, flattens them, and overwrites exactly the partitions it
read, so running it twice leaves the rows of one run. It then
registers or updates the processed table. Each step runs only if the previous one
succeeded; any failure raises.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.operators.flatten import current_observations, observations
from obslake.plans.catalog import listed_days, new_database, register_table
from obslake.schemas import (
    DIRECTORY_COLUMNS, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, PROCESSED_SCHEMA, WAREHOUSE_SCHEMA,
)
from obslake.session import ensure_utc, run_folder
from obslake.sources.lake import append_parquet, read_processed, read_zone, write_partitioned
from obslake.sources.raw_zone import current_objects, in_date_range, on_days, records
from obslake.sources.tables import landings

PROCESSED = list(OBSERVATION_COLUMNS) + list(DIRECTORY_COLUMNS)
BATCH_CUTOFF = "2026-02-15T00:00:00Z"

# Incremental zone rows: observations plus the landing key they came from. An object without
# records has one row all the same, marked ``no_records``, which tells that it was processed.
LEDGER_SCHEMA = T.StructType(
    list(OBSERVATION_SCHEMA.fields) + [T.StructField("landing_key", T.StringType()), T.StructField("no_records", T.BooleanType())]
)
AUDIT_SCHEMA = "run_no int, year string, month string, day string, rows_before long, rows_after long, replaced boolean"
Day = tuple[str | None, str | None, str | None]


def flatten_objects(objects: DataFrame, keep: tuple[str, ...] = DIRECTORY_COLUMNS) -> DataFrame:
    """Objects → records → observations with the object's directory columns."""
    obs = observations(records(objects), keep=keep)
    return obs.select(*OBSERVATION_COLUMNS, *keep)


def _zone_days(spark: SparkSession, path: str, log: DataFrame) -> dict[Day, tuple[int, str]]:
    """Rows of each of a landing log's days in a processed zone, and one of its files; empty if there is no zone yet.

    Only row counts are read from the files, no values.
    """
    try:
        zone = read_zone(spark, path, OBSERVATION_SCHEMA)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    days = zone.where(on_days(listed_days(log))).groupBy(*DIRECTORY_COLUMNS).agg(F.count("*").alias("rows"), F.min("_metadata.file_path").alias("file"))
    return {(r.year, r.month, r.day): (r.rows, r.file) for r in days.collect()}


def empty_days(spark: SparkSession, path: str, days: list[Day]) -> None:
    """Overwrite the partitions of ``days`` with no rows."""
    db = new_database(spark, "emptied")
    register_table(spark, f"{db}.zone", PROCESSED_SCHEMA, "parquet", path)
    text = lambda v: "null" if v is None else "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    for day in days:
        spec = ", ".join(f"{c} = {text(v)}" for c, v in zip(DIRECTORY_COLUMNS, day))
        spark.sql(f"INSERT OVERWRITE {db}.zone PARTITION ({spec}) SELECT {', '.join(['null'] * len(OBSERVATION_COLUMNS))} WHERE false")
    spark.sql(f"DROP DATABASE {db} CASCADE")


def replace_days(spark: SparkSession, landing_log: DataFrame, out_path: str, audit: bool = False) -> list[tuple]:
    """Overwrite every processed day that the log's current objects are of, and no other.

    Days whose objects hold no records end up empty. With ``audit``, (year, month, day, rows
    before, rows after) of every day read.
    """
    before = _zone_days(spark, out_path, landing_log)
    write_partitioned(current_observations(landing_log, keep=DIRECTORY_COLUMNS), out_path, mode="overwrite")
    if not before and not audit:
        return []
    day = F.max_by(F.struct(*DIRECTORY_COLUMNS), "landed_at").alias("o")
    read = [tuple(r) for r in landing_log.groupBy("landing_key").agg(day).select("o.*").distinct().collect()]
    after = _zone_days(spark, out_path, landing_log)
    stale = [d for d in read if d in before and before[d] == after.get(d)]
    if stale:
        empty_days(spark, out_path, stale)
    rows = lambda found, d: found[d][0] if d in found else 0
    return [(*d, rows(before, d), 0 if d in stale else rows(after, d)) for d in read]


def audited_refresh(spark: SparkSession, landing_log: DataFrame, out_path: str, audit_path: str) -> None:
    """Refresh the processed zone and append what became of each day read to the audit table.

    Runs are numbered from 1. Entries of earlier runs stay.
    """
    ensure_utc(spark)
    try:
        last = spark.read.schema(AUDIT_SCHEMA).parquet(audit_path).agg(F.max("run_no")).first()[0] or 0
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        last = 0
    entries = [(last + 1, *day, old, new, old > 0) for *day, old, new in replace_days(spark, landing_log, out_path, audit=True)]
    spark.createDataFrame(entries, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(audit_path)


def refresh_audit_log(spark: SparkSession, tables_dir: str, cutoff: str = BATCH_CUTOFF) -> DataFrame:
    """Rows of every day before and after two refreshes: of objects landed before ``cutoff``, then of all."""
    out, audit = run_folder(spark, "processed"), run_folder(spark, "refresh-audit")
    log = landings(spark, tables_dir)
    for visible in (log.where(F.col("landed_at") < F.to_timestamp(F.lit(cutoff))), log):
        audited_refresh(spark, visible, out, audit)
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit)


def refresh(
    spark: SparkSession, landing_log: DataFrame, out_path: str, table: str | None = None,
    first_day: str | None = None, last_day: str | None = None,
) -> DataFrame:
    """Refresh the processed zone at ``out_path`` from the raw zone's objects.

    With ``first_day`` or ``last_day`` (either may be left open) only those directories are read and only their
    partitions replaced; all other partitions stay untouched.
    """
    ensure_utc(spark)
    if first_day or last_day:
        landing_log = landing_log.where(in_date_range(first_day or "0000-01-01", last_day or "9999-12-31"))
    replace_days(spark, landing_log, out_path)
    if table:
        register_table(spark, table, PROCESSED_SCHEMA, "parquet", out_path)
        return spark.table(table).select(*PROCESSED)
    return read_processed(spark, out_path, with_directories=True)


def raw_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the whole processed zone and catalog it; returns the processed table."""
    out = run_folder(spark, "processed")
    db = new_database(spark)
    return refresh(spark, landings(spark, tables_dir), out, f"{db}.processed")


def raw_refresh_range(spark: SparkSession, tables_dir: str, first_day: str = "2026-02-01", last_day: str = "2026-02-07") -> DataFrame:
    """Refresh only the raw directories dated ``first_day`` to ``last_day`` inclusive."""
    out = run_folder(spark, "processed-range")
    return refresh(spark, landings(spark, tables_dir), out, first_day=first_day, last_day=last_day)


def processed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refreshed observations queried in place by catalog name (six columns)."""
    out = run_folder(spark, "processed")
    db = new_database(spark)
    refresh(spark, landings(spark, tables_dir), out, f"{db}.processed")
    return read_processed(spark, f"{db}.processed")


def partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every observation partitioned by directory date; rows per partition read back."""
    out = run_folder(spark, "partitioned")
    obs = current_observations(landings(spark, tables_dir), keep=DIRECTORY_COLUMNS)
    write_partitioned(obs, out, mode="overwrite")
    back = read_zone(spark, out, OBSERVATION_SCHEMA)
    return back.groupBy(*DIRECTORY_COLUMNS).agg(
        F.count("*").alias("rows")
    )


def processed_append(spark: SparkSession, tables_dir: str, cutoff: str = BATCH_CUTOFF) -> DataFrame:
    """Append the observations of objects landed before ``cutoff``, then the rest."""
    out = run_folder(spark, "appended")
    obs = current_observations(landings(spark, tables_dir), keep=("landed_at", *DIRECTORY_COLUMNS))
    before = F.col("landed_at") < F.to_timestamp(F.lit(cutoff))
    for load in (before, ~before):
        append_parquet(obs.where(load).drop("landed_at"), out)
    return read_processed(spark, out)


def _null_safe_anti(new: DataFrame, existing: DataFrame, cols: list[str]) -> DataFrame:
    cond = [new[c].eqNullSafe(existing[c]) for c in cols]
    return new.join(existing, cond, "left_anti")


def upsert(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Insert the rows not already in ``table`` (all columns compared, nulls equal)."""
    cols = rows.columns
    current = spark.table(table).select(*cols)
    fresh = _null_safe_anti(rows.distinct(), current, cols)
    fresh.select(*spark.table(table).columns).write.insertInto(table)


def processed_upsert(spark: SparkSession, tables_dir: str, cutoff: str = BATCH_CUTOFF) -> DataFrame:
    """Merge two overlapping loads into one table; each observation ends up there once."""
    ensure_utc(spark)
    out = run_folder(spark, "upsert")
    db = new_database(spark)
    table = f"{db}.observations"
    register_table(spark, table, OBSERVATION_SCHEMA, "parquet", out,
                   partitioned=False, replace=False)
    obs = current_observations(landings(spark, tables_dir), keep=("landed_at",))
    first = obs.where(F.col("landed_at") < F.to_timestamp(F.lit(cutoff)))
    for load in (first, obs):
        upsert(spark, load.select(*OBSERVATION_COLUMNS), table)
    return spark.table(table).select(*OBSERVATION_COLUMNS)


def load_warehouse(spark: SparkSession, obs: DataFrame, table: str, location: str) -> DataFrame:
    """Create the typed six-column table if absent and insert in its column order."""
    from obslake.functions.timefmt import parse_instant

    register_table(spark, table, WAREHOUSE_SCHEMA, "parquet", location, partitioned=False, replace=False)
    typed = obs.select(
        parse_instant(F.col("ingested_at")).alias("ingested_at"), *[F.col(c) for c in OBSERVATION_COLUMNS[1:]]
    )
    order = spark.table(table).columns
    typed.select(*order).write.insertInto(table)
    return spark.table(table)


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation loaded into the typed warehouse table (ingested_at a timestamp)."""
    ensure_utc(spark)
    out = run_folder(spark, "warehouse")
    db = new_database(spark)
    obs = current_observations(landings(spark, tables_dir))
    return load_warehouse(spark, obs, f"{db}.weather_observations", out)


def incremental_refresh_run(spark: SparkSession, visible: DataFrame, out_path: str) -> None:
    """Process only objects whose key no earlier run processed; append their records.

    The processed zone stores each row's ``landing_key``, so the zone itself records
    what was processed: a run commits its rows and its progress in one write, and a
    rerun after a failure neither loses nor repeats an object. The anti-join reads only
    the days that the visible objects are from.
    """
    objects = current_objects(visible)
    days = listed_days(visible)
    if not days:
        return
    try:
        done = read_zone(spark, out_path, LEDGER_SCHEMA).where(on_days(days)).select("landing_key", *DIRECTORY_COLUMNS)
        objects = objects.join(done, ["landing_key", *DIRECTORY_COLUMNS], "left_anti")
    except Exception as err:  # first run: nothing processed yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
    lines = F.filter(F.split("body", "\n", -1), lambda line: line.rlike(r"\S"))
    recs = objects.select("landing_key", *DIRECTORY_COLUMNS, F.explode_outer(lines).alias("line")).withColumn("no_records", F.col("line").isNull())
    kept = ("landing_key", "no_records", *DIRECTORY_COLUMNS)
    append_parquet(observations(recs, keep=kept).select(*OBSERVATION_COLUMNS, *kept), out_path)


def read_incremental(spark: SparkSession, path: str) -> DataFrame:
    """The observations that incremental runs have written, with their directories."""
    return read_zone(spark, path, LEDGER_SCHEMA).where("no_records is not true").select(*PROCESSED)


def incremental_refresh(spark: SparkSession, tables_dir: str, cutoff: str = BATCH_CUTOFF) -> DataFrame:
    """Two incremental runs (objects landed before ``cutoff``, then all) and a no-op third."""
    ensure_utc(spark)
    out = run_folder(spark, "incremental")
    log = landings(spark, tables_dir)
    incremental_refresh_run(spark, log.where(F.col("landed_at") < F.to_timestamp(F.lit(cutoff))), out)
    incremental_refresh_run(spark, log, out)
    incremental_refresh_run(spark, log, out)
    return read_incremental(spark, out)
