"""Exactly-once first arrivals of raw objects across micro-batches and restarts.

A landing key is read once: the first time it arrives, from its earliest-landed row.
Each micro-batch keeps the earliest row per key within the batch, drops keys that an
earlier batch already took (the key ledger under ``<output>/_keys``, partitioned by the
key's directory, so the anti-join reads only the span of days that the batch is from), and hands the new objects to a writer. Every write of batch ``N`` goes
to partitions tagged ``batch=N`` with dynamic overwrite, so a batch retried after a
failure replaces its own output instead of adding to it. The stream checkpoint lives
beside the output. No watermark: late objects are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.schemas import DIRECTORY_COLUMNS, LANDING_SCHEMA
from obslake.session import ensure_utc
from obslake.sources.lake import by_directory
from obslake.sources.raw_zone import first_objects, in_date_range

KEY_LEDGER_SCHEMA = T.StructType(
    [T.StructField("landing_key", T.StringType()), T.StructField("batch", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in (*DIRECTORY_COLUMNS, "slot")]
)


def landing_stream(
    spark: SparkSession, folder: str, glob: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """The landing log as a stream of the Parquet files in ``folder`` (each read once)."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Write one micro-batch's rows under ``batch=<id>`` partitions (idempotent on retry)."""
    tagged = df.withColumn("batch", F.lit(batch_id).cast("long"))
    cols = [*partition_cols, "batch"]
    by_directory(tagged, cols).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*cols).format(fmt).save(path)


def write_slot(df: DataFrame, path: str, slot: str, partition_cols: list[str] | None = None) -> None:
    """Replace what ``slot`` holds of the partitions in ``df``. Slots are used in turn, so files stay few."""
    cols = [*(partition_cols or []), "slot"]
    by_directory(df.withColumn("slot", F.lit(slot)), cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


class KeyLedger:
    """The landing keys that batches have taken, in a number of files that does not grow with the number of batches.

    Each batch writes its keys to a slot of its own. At every ``merge_every``-th batch the keys of all
    before it are merged into one of two further slots. Which slots hold what follows from the batch's
    number alone, and a slot is used again only when two merges have passed. So a batch that is
    repeated after a failure, its merge included, finds all that it found before.
    """

    def __init__(self, spark: SparkSession, path: str, merge_every: int = 64):
        self.spark, self.path, self.merge_every = spark, path, merge_every

    def _keys(self, merged_at: int, before: int) -> DataFrame | None:
        """Keys merged at batch ``merged_at``, and those of the batches from there to ``before``."""
        try:
            rows = self.spark.read.schema(KEY_LEDGER_SCHEMA).parquet(self.path)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        recent = F.col("slot").isin([self._slot(b) for b in range(merged_at, before)]) & F.col("batch").between(merged_at, before - 1)
        return rows.where(recent | (F.col("slot") == self._merged_slot(merged_at)) if merged_at else recent)

    def _slot(self, batch_id: int) -> str:
        return f"batch-{batch_id % (2 * self.merge_every)}"

    def _merged_slot(self, batch_id: int) -> str:
        return f"merged-{batch_id // self.merge_every % 2}"

    def merge(self, batch_id: int) -> None:
        """Merge the keys of all batches before this one, if it is its turn."""
        if batch_id and batch_id % self.merge_every == 0 and (keys := self._keys(batch_id - self.merge_every, batch_id)) is not None:
            write_slot(keys.drop("slot"), self.path, self._merged_slot(batch_id), list(DIRECTORY_COLUMNS))

    def taken(self, batch_id: int, first_day: str, last_day: str) -> DataFrame | None:
        """Keys of these days that batches before this one took; None if there is no ledger yet."""
        keys = self._keys(batch_id - batch_id % self.merge_every, batch_id)
        return None if keys is None else keys.where(in_date_range(first_day, last_day)).select("landing_key")

    def add(self, objects: DataFrame, batch_id: int) -> None:
        keys = objects.select("landing_key", *DIRECTORY_COLUMNS, F.lit(batch_id).cast("long").alias("batch"))
        write_slot(keys, self.path, self._slot(batch_id), list(DIRECTORY_COLUMNS))


def new_objects(batch: DataFrame, batch_id: int, ledger: KeyLedger) -> DataFrame:
    """Objects of this batch whose key no earlier batch took, earliest-landed row each."""
    firsts = first_objects(batch)
    day = F.concat_ws("-", *DIRECTORY_COLUMNS)
    first, last = batch.agg(F.min(day), F.max(day)).first()
    taken = ledger.taken(batch_id, first, last) if first else None
    if taken is not None:
        firsts = firsts.join(taken, "landing_key", "left_anti")
    return firsts


def run_arrivals(
    spark: SparkSession, source: DataFrame, out_path: str, handle: Callable[[DataFrame, int], None],
    checkpoint: str | None = None, available_now: bool = True, processing_time: str | None = None, merge_every: int = 64,
):
    """Run ``handle(new_objects, batch_id)`` per micro-batch until the source is drained.

    ``handle`` must write only what a repeated batch replaces. The new objects
    are persisted once per batch for the output and ledger writes. Recomputing them
    after an executor loss gives the same rows: the micro-batch source is replayable and
    the ledger read is limited to earlier batches, which this batch never writes.
    """
    ensure_utc(spark)
    ledger = KeyLedger(spark, out_path.rstrip("/") + "/_keys", merge_every)
    checkpoint = checkpoint or out_path.rstrip("/") + "/_checkpoint"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ledger.merge(batch_id)
        objects = new_objects(batch, batch_id, ledger).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handle(objects, batch_id)
            ledger.add(objects, batch_id)
        finally:
            objects.unpersist()

    writer = source.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if available_now and not processing_time:
        query.awaitTermination()
    return query


def raw_file_stream(spark: SparkSession, raw_path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A raw zone of files as a stream of objects (new files, late ones included).

    Same columns as the landing log: the key from the zone's folder name down, the
    directory values as written, the file modification time as ``landed_at`` and the
    content as ``body``. File names may hold ':' on the local file system.
    """
    from obslake.sources.raw_zone import COLON_SAFE_OPTIONS

    binary = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(binary).option("recursiveFileLookup", "true")
    for k, v in COLON_SAFE_OPTIONS.items():
        reader = reader.option(k, v)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = reader.load(raw_path)
    zone = raw_path.rstrip("/").rsplit("/", 1)[-1]
    rel = F.regexp_extract(F.col("path"), "/" + zone + r"/(.*)$", 1)
    return files.select(
        F.concat(F.lit(zone + "/"), rel).alias("landing_key"),
        *[F.regexp_extract(F.col("path"), "/" + c + r"=([^/]*)/", 1).alias(c) for c in DIRECTORY_COLUMNS],
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )
