"""Session helpers shared by every job.

All timestamp text in the lake is UTC, so jobs pin the session time zone to UTC.
Jobs that write intermediate or result tables put them under the shared folder named
by ``spark.checkpoint.dir``; a local session without one gets a private temporary
folder, a cluster session without one is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, on which date extraction and ISO text depend.

    Also accept JSON objects that name a key twice, which is legal, and hand Python workers
    1,000 rows at a time, as rows may hold long texts; another number that is set stays.
    """
    if spark.conf.get(ARROW_ROWS) == "10000":
        spark.conf.set(ARROW_ROWS, "1000")
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a local
    session may fall back to a fresh private temporary folder, which then also becomes
    the checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: cluster jobs need a shared folder for "
            "checkpoints and written tables"
        )
    root = tempfile.mkdtemp(prefix="obslake-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/obslake-runs/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

