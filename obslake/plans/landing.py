"""Raw-zone jobs: object inventory, quarantine, validation, quality, landing, compaction."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.functions.timefmt import date_dirs, parse_instant
from obslake.operators.fetch import envelope_json, envelope_payload, landable, landing_columns, parse_body
from obslake.operators.flatten import REASONS, current_validated, envelope_text, fail_on_rejects, parse_records, payload_number, split_accepted
from obslake.operators.joins import bounded_broadcast
from obslake.plans.catalog import listed_days, new_database, register_table, sync_partitions, table_partitions
from obslake.schemas import DIRECTORY_COLUMNS, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from obslake.session import ensure_utc, run_folder
from obslake.sources.http import DEFAULT_TIMEOUT_S, fetch_to
from obslake.sources.lake import land_lines, read_lines, read_zone, write_partitioned
from obslake.sources.raw_zone import current_objects, key_file_name, records
from obslake.sources.tables import fetches, landings, sources

DIRS = list(DIRECTORY_COLUMNS)


def dedupe_objects(landing_log: DataFrame) -> DataFrame:
    """One row per key: latest landed_at, its directory and body size, copies and versions."""
    row = F.struct("landed_at", "year", "month", "day", F.octet_length("body").cast("long").alias("body_bytes"))
    g = landing_log.groupBy("landing_key").agg(
        F.max_by(row, F.col("landed_at")).alias("o"),
        F.count("*").alias("copies"),
        F.count_distinct("landed_at").alias("versions"),
    )
    return g.select(
        "landing_key", *[F.col("o")[c].alias(c) for c in ("year", "month", "day", "landed_at", "body_bytes")],
        "copies", "versions",
    )


def dedupe_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated object table, written and read back."""
    out = run_folder(spark, "objects")
    dedupe_objects(landings(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def zone_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directory: objects, part files, bytes and the last landing time."""
    objs = dedupe_objects(landings(spark, tables_dir))
    part = key_file_name(F.col("landing_key")).startswith("part-")
    return objs.groupBy(*DIRS).agg(
        F.count("*").alias("objects"),
        F.count_if(part).alias("part_files"),
        F.sum("body_bytes").alias("bytes"),
        F.max("landed_at").alias("last_landed_at"),
    )


def discover_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog the raw zone's directories as partitions of a table and list them; no records are read."""
    table = f"{new_database(spark)}.raw_text"
    schema = T.StructType([T.StructField("value", T.StringType())])
    register_table(spark, table, schema, "text", run_folder(spark, "raw"), recover=False)
    sync_partitions(spark, table, listed_days(landings(spark, tables_dir)))
    return table_partitions(spark, table)


def corrupt_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not JSON objects, written verbatim to a quarantine table."""
    out = run_folder(spark, "quarantine")
    parsed = parse_records(records(current_objects(landings(spark, tables_dir))))
    bad = parsed.where(~F.col("is_json")).select("landing_key", "line_no", *DIRS, "line")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def write_validated(checked: DataFrame, accepted_path: str, rejected_path: str, strict: bool = False) -> DataFrame:
    """Accepted observations to a partitioned zone, rejects with reason to quarantine.

    ``checked`` has a ``reason`` (null = accepted). Strict mode fails the job on the first rejected
    record, before anything is written. Returns every record read back from the two written tables.
    """
    spark, store = checked.sparkSession, run_folder(checked.sparkSession, "checked-records")
    if strict:
        checked = fail_on_rejects(checked)
    checked.write.parquet(store)  # records are parsed once for both tables
    checked = spark.read.parquet(store)
    accepted, rejected = split_accepted(checked)
    write_partitioned(accepted, accepted_path, mode="overwrite")
    rejected.write.mode("overwrite").parquet(rejected_path)
    cols = ["landing_key", "line_no", *OBSERVATION_COLUMNS]
    good = read_zone(spark, accepted_path, accepted.schema)
    return good.select(*cols, F.lit(None).cast("string").alias("reason")).unionByName(
        spark.read.parquet(rejected_path).select(*cols, "reason")
    )


def validate_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its rejection reason; accepted and rejected rows written apart."""
    base = run_folder(spark, "validated")
    checked = current_validated(landings(spark, tables_dir), keep=("landing_key", "line_no", *DIRECTORY_COLUMNS))
    return write_validated(checked, base + "/accepted", base + "/quarantine")


def quality_report_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directory: objects, records, accepted, each rejection reason, repeated rows."""
    log = landings(spark, tables_dir)
    per_dir = log.groupBy(*DIRS).agg(
        F.count_distinct("landing_key").alias("objects"), F.count("*").alias("_rows")
    )
    checked = current_validated(log, keep=DIRECTORY_COLUMNS)
    rec = checked.groupBy(*DIRS).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
    )
    out = per_dir.join(rec, DIRS, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        *DIRS, "objects",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("records", "accepted", *REASONS)],
        (F.col("_rows") - F.col("objects")).alias("extra_rows"),
    )


def landing_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable records written unchanged under the UTC date of their ingest instant."""
    ensure_utc(spark)
    out = run_folder(spark, "landed")
    parsed = parse_records(records(current_objects(landings(spark, tables_dir)), keep=()))
    inst = parse_instant(envelope_text("ingested_at"))
    good = parsed.where(F.col("is_json")).withColumn("_i", inst).where(F.col("_i").isNotNull())
    y, m, d = date_dirs(F.col("_i"))
    land_lines(good.select(F.col("line").alias("value"), y.alias("year"), m.alias("month"), d.alias("day")), out)
    return read_lines(spark, out).groupBy(*DIRS).agg(F.count("*").alias("records"))


def land_fetches(spark: SparkSession, attempts: DataFrame, source_tags: DataFrame, raw_path: str) -> DataFrame:
    """Wrap, key and land the successful attempts; one status row per attempt.

    Envelopes are appended as JSON Lines under ``year=/month=/day=`` of the fetch
    instant; nothing existing is replaced. Attempts already landed by an earlier run
    (recorded in the zone's ``_landed`` ledger, which readers skip) are not landed
    again. A run's files are in folders of its own, which the next run takes over and writes
    anew if this one stopped before it entered its attempts in the ledger. So each attempt
    lands once, if one run works at a time and a rerun sees the attempts of the one that stopped.
    """
    ensure_utc(spark)
    f = parse_body(attempts).join(bounded_broadcast(source_tags), "source_id", "left")
    ok = landable()
    lc = landing_columns(F.col("fetched_at"))
    status = f.select(
        "attempt_id", "station_id", ok.alias("landed"),
        F.when(ok, lc[4]).alias("landing_key"), F.when(ok, lc[0]).alias("ingested_at"),
        F.when(ok, lc[1]).alias("year"), F.when(ok, lc[2]).alias("month"), F.when(ok, lc[3]).alias("day"),
        "error", "source_tag", "body",
    )
    todo = status.where(F.col("landed"))
    ledger = raw_path.rstrip("/") + "/_landed"
    run = 0
    try:
        done = spark.read.schema("attempt_id long, landing_key string, run long").parquet(ledger)
        run = (done.agg(F.max("run")).first()[0] or 0) + 1
        todo = todo.join(done.select("attempt_id"), "attempt_id", "left_anti")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    lines = todo.select(
        envelope_json(F.col("ingested_at"), F.col("source_tag"), F.col("body")).alias("value"), *DIRS
    )
    land_lines(lines, raw_path, mode="overwrite", run=run)
    todo.select("attempt_id", "landing_key").write.mode("overwrite").parquet(f"{ledger}/run={run}")
    return status.drop("source_tag", "body")


def fetch_and_land(
    spark: SparkSession, requests: DataFrame, source_tags: DataFrame, raw_path: str, timeout: float = DEFAULT_TIMEOUT_S, tasks: int | None = None,
) -> DataFrame:
    """Make every request, land the answers that are JSON objects, and report what the raw zone holds of each.

    ``requests`` has ``attempt_id``, ``station_id``, ``source_id`` and ``url``. Answers are stored before
    they land, so a task that is run again can ask twice but lands one answer. A failed request only
    gives its row an error.
    """
    ensure_utc(spark)
    answers = fetch_to(requests.select("attempt_id", "station_id", "source_id", "url"), run_folder(spark, "answers"), timeout=timeout, tasks=tasks)
    land_fetches(spark, answers, source_tags, raw_path)
    line = envelope_json(landing_columns(F.col("fetched_at"))[0], F.col("source_tag"), F.col("body"))
    asked = parse_body(answers).join(bounded_broadcast(source_tags), "source_id", "left").select(
        "attempt_id", "station_id", F.when(landable(), F.sha2(line, 256)).alias("digest"), F.coalesce("error", F.lit("the answer is not a JSON object")).alias("error")
    )
    # Lines do not name their request. Equal ones hold the same answer at the same instant, so any order will do.
    nth = F.row_number().over(Window.partitionBy("digest").orderBy(F.lit(0)))
    landed = parse_records(read_lines(spark, raw_path).withColumnRenamed("value", "line")).select(
        F.sha2("line", 256).alias("digest"), envelope_text("source").alias("source"), payload_number("latitude").alias("latitude"),
        payload_number("longitude").alias("longitude"), envelope_payload(F.col("line")).alias("payload"), envelope_text("ingested_at").alias("ingested_at"), *DIRS,
    ).withColumn("nth", nth)
    found = asked.where("digest is not null").withColumn("nth", nth).join(landed, ["digest", "nth"], "left").drop("nth")
    rows = found.unionByName(asked.where("digest is null"), allowMissingColumns=True)
    here = F.col("payload").isNotNull()
    return rows.select(
        "attempt_id", "station_id", here.alias("landed"), "source", "latitude", "longitude", "payload", "ingested_at", *DIRS, F.when(~here, F.col("error")).alias("error")
    )


def ingest_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every successful fetch in a raw zone; the status row of every attempt."""
    raw = run_folder(spark, "raw")
    tags = sources(spark, tables_dir).select("source_id", "source_tag")
    status = land_fetches(spark, fetches(spark, tables_dir), tags, raw)
    return status


def compact_zone(objects: DataFrame, path: str) -> None:
    """Pack every non-blank line of each directory's objects into few JSON Lines files.

    Lines are copied byte for byte. A directory's files are replaced only when the
    whole write commits (dynamic partition overwrite), so readers never see a
    half-compacted directory.
    """
    recs = records(objects, keep=tuple(DIRS))
    land_lines(recs.select(F.col("line").alias("value"), *DIRS), path, mode="overwrite")


def raw_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the raw zone; per directory the records read back and the objects before."""
    out = run_folder(spark, "compacted")
    objs = current_objects(landings(spark, tables_dir))
    compact_zone(objs, out)
    before = objs.groupBy(*DIRS).agg(
        F.count("*").alias("objects_before"), F.sum(F.octet_length("body")).cast("long").alias("bytes_before")
    )
    after = read_lines(spark, out).where(F.col("value").rlike(r"\S")).groupBy(*DIRS).agg(F.count("*").alias("records"))
    return after.join(before, DIRS, "inner").select(*DIRS, "records", "objects_before", "bytes_before")
