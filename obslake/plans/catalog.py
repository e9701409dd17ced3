"""Catalog operations on the session catalog: external tables over the lake's files.

Tables are registered with DDL so partition columns stay zero-padded strings; data
files are never copied or moved. The schema of raw records is one aggregate over them as
variants, and partitions come from a list of directories, so cataloging writes no records.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.functions.jsonvals import object_variant
from obslake.schemas import DIRECTORY_COLUMNS
from obslake.session import ensure_utc, run_folder
from obslake.sources.lake import NULL_DIRECTORY
from obslake.sources.raw_zone import newest_deliveries

# Raw lines end at line feeds only, so a carriage return within a record does not split it.
RAW_OPTIONS = {"lineSep": "\n"}
# What a variant's type text has besides names in backquotes: names, and the types that Spark SQL has no word for.
_VARIANT_TYPE = re.compile(r"`(?:[^`]|``)*`|(?P<name>\w+)(?=: )|(?P<type>OBJECT|VOID|VARIANT|DECIMAL\(\d+,\d+\))")
_SQL_TYPES = {"OBJECT": "STRUCT", "VOID": "STRING", "VARIANT": "STRING"}


def create_database(spark: SparkSession, name: str) -> str:
    """Create ``name`` if absent, its folder under the shared root (not the working directory)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{run_folder(spark, 'catalog-' + name)}'")
    return name


def new_database(spark: SparkSession, prefix: str = "obslake") -> str:
    """A new database with a unique name for one run's tables."""
    return create_database(spark, f"{prefix}_{uuid.uuid4().hex[:10]}")


@contextmanager
def case_sensitive(spark: SparkSession) -> Iterator[None]:
    """Names that differ in case only are two fields, as in JSON."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def _sql_text(value: str) -> str:
    """A value as an SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"{quoted(f.name)} {sql_type(f.dataType)}" for f in schema.fields)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_type(t: T.DataType) -> str:
    """A type as SQL, with all field names quoted."""
    if isinstance(t, T.ArrayType):
        return f"array<{sql_type(t.elementType)}>"
    if isinstance(t, T.StructType):
        return "struct<" + ", ".join(f"{quoted(f.name)}: {sql_type(f.dataType)}" for f in t.fields) + ">"
    return t.simpleString()


def data_schema(schema: T.StructType) -> T.StructType:
    """A schema without the directory columns and the corrupt-record column."""
    return T.StructType([f for f in schema.fields if f.name not in DIRECTORY_COLUMNS and f.name != "_corrupt_record"])


def register_table(
    spark: SparkSession, table: str, schema: T.StructType, fmt: str, location: str,
    partitioned: bool = True, replace: bool = True, options: dict[str, str] | None = None, recover: bool = True,
    folders: tuple[str, ...] = DIRECTORY_COLUMNS,
) -> None:
    """Create (or replace) an external table over ``location``; the files survive a drop.

    Partitioned tables declare ``folders``, by default ``year``, ``month``, ``day``, as strings and have their
    existing partition directories registered, unless ``recover`` is off. Columns may differ in case only; queries then
    need ``spark.sql.caseSensitive`` too.
    """
    cols = _ddl_columns(data_schema(schema))
    if partitioned:
        cols += ", " + ", ".join(f"`{c}` string" for c in folders)
    opts = " OPTIONS (" + ", ".join(f"'{k}' {_sql_text(v)}" for k, v in options.items()) + ")" if options else ""
    part = f" PARTITIONED BY ({', '.join(folders)})" if partitioned else ""
    with case_sensitive(spark):
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING {fmt}{opts}{part} LOCATION '{location}'")
        if partitioned and recover:
            spark.catalog.recoverPartitions(table)


def table_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Registered partitions as zero-padded ``year``, ``month``, ``day`` strings."""
    parts = spark.sql(f"SHOW PARTITIONS {table}")
    spec = F.col("partition")
    return parts.select(*[F.regexp_extract(spec, c + r"=([^/]*)", 1).alias(c) for c in DIRECTORY_COLUMNS])


def sync_partitions(spark: SparkSession, table: str, days: Iterable[tuple], drop: bool = False) -> tuple[list[tuple], list[tuple]]:
    """Register the directories ``days`` that ``table`` lacks; the (appeared, vanished) ones.

    Vanished partitions are dropped from the catalog only with ``drop``. Only metadata changes.
    """
    listed = {tuple(NULL_DIRECTORY if v is None else v for v in day) for day in days}
    known = {tuple(r) for r in table_partitions(spark, table).collect()}
    appeared, vanished = sorted(listed - known), sorted(known - listed)
    value = lambda v: "null" if v == NULL_DIRECTORY else _sql_text(v)
    spec = lambda day: "PARTITION (" + ", ".join(f"{c} = {value(v)}" for c, v in zip(DIRECTORY_COLUMNS, day)) + ")"
    with case_sensitive(spark):
        for at in range(0, len(appeared), 500):
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(map(spec, appeared[at : at + 500]))}")
        for at in range(0, len(vanished) if drop else 0, 500):
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(spec, vanished[at : at + 500]))}")
    return appeared, vanished


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """Every leaf path (dot-joined) and its type; structs are descended, arrays are leaves."""
    out: list[tuple[str, str]] = []
    for f in schema.fields:
        path = prefix + f.name
        if isinstance(f.dataType, T.StructType):
            out.extend(leaf_paths(f.dataType, path + "."))
        else:
            out.append((path, type_name(f.dataType)))
    return out


def type_name(t: T.DataType) -> str:
    """Type text: bigint, double, string, boolean, array<T>, struct<a:T,...>."""
    if isinstance(t, T.NullType):
        return "string"
    if isinstance(t, T.ArrayType):
        return f"array<{type_name(t.elementType)}>"
    if isinstance(t, T.StructType):
        return "struct<" + ",".join(f"{f.name}:{type_name(f.dataType)}" for f in t.fields) + ">"
    return t.simpleString()


def _without_empty(t: T.StructType) -> T.StructType:
    """A schema without the objects in which no field was ever seen; those within arrays stay."""
    fields = [T.StructField(f.name, _without_empty(f.dataType) if isinstance(f.dataType, T.StructType) else f.dataType) for f in t.fields]
    return T.StructType([f for f in fields if not (isinstance(f.dataType, T.StructType) and not f.dataType.fields)])


def variant_schema(text: str) -> T.StructType:
    """The schema in a variant's type text.

    Numbers with a fraction, or too large for 64 bits, are doubles. Mixed kinds and what is only ever null are strings.
    """

    def as_sql(found: re.Match) -> str:
        if found["name"]:
            return quoted(found["name"])
        return _SQL_TYPES.get(found["type"], "DOUBLE") if found["type"] else found[0]

    kind = T.DataType.fromDDL(_VARIANT_TYPE.sub(as_sql, text))
    return _without_empty(kind) if isinstance(kind, T.StructType) else T.StructType([])


def infer_schemas(deliveries: DataFrame, by: str) -> dict[object, T.StructType]:
    """The merged schema of all JSON-object records in ``body``, for each value of ``by``.

    One pass that combines before the shuffle; names are case-sensitive and nothing is sampled.
    """
    lines = deliveries.select(F.col(by).alias("of"), F.explode(F.split("body", "\n", -1)).alias("line"))
    found = lines.groupBy("of").agg(F.schema_of_variant_agg(object_variant(F.col("line"))).alias("kind")).collect()
    return {r.of: variant_schema(r.kind) for r in found}


def infer_schema(deliveries: DataFrame) -> T.StructType:
    """The merged schema of all JSON-object records in ``body``; empty if there are none."""
    return infer_schemas(deliveries.withColumn("all", F.lit(0)), "all").get(0, T.StructType([]))


def listed_days(deliveries: DataFrame) -> list[tuple]:
    """The distinct directories of a landing log."""
    return [tuple(r) for r in deliveries.select(*DIRECTORY_COLUMNS).distinct().collect()]


def merge_added(old: T.StructType, new: T.StructType) -> T.StructType:
    """``old`` plus the fields only ``new`` has, recursively; existing types are kept."""
    fields = []
    new_by_name = {f.name: f for f in new.fields}
    for f in old.fields:
        n = new_by_name.get(f.name)
        if n is not None and isinstance(f.dataType, T.StructType) and isinstance(n.dataType, T.StructType):
            fields.append(T.StructField(f.name, merge_added(f.dataType, n.dataType), True))
        else:
            fields.append(f)
    old_names = {f.name for f in old.fields}
    fields += [f for f in new.fields if f.name not in old_names]
    return T.StructType(fields)


# Catalog jobs.


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Leaf paths of a schema plus the string directory columns, as a small DataFrame."""
    rows = leaf_paths(schema) + [(c, "string") for c in DIRECTORY_COLUMNS]
    return spark.createDataFrame(rows, "path string, data_type string")


def catalog_raw(spark: SparkSession, log: DataFrame, table: str, location: str) -> T.StructType:
    """Catalog the raw zone at ``location``, whose objects ``log`` lists, with the schema of its records."""
    schema = infer_schema(newest_deliveries(log))
    register_table(spark, table, schema, "json", location, options=RAW_OPTIONS, recover=False)
    sync_partitions(spark, table, listed_days(log))
    return schema


def infer_raw_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the raw records' nested schema, catalog the raw table, list every leaf."""
    from obslake.sources.tables import landings

    schema = catalog_raw(spark, landings(spark, tables_dir), f"{new_database(spark)}.raw", run_folder(spark, "raw-json"))
    return schema_rows(spark, schema)


def catalog_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the processed zone, then catalog it from its Parquet schema; list its columns."""
    from obslake.plans.refresh import refresh
    from obslake.sources.tables import landings

    out = run_folder(spark, "processed")
    refresh(spark, landings(spark, tables_dir), out)
    inferred = spark.read.option("mergeSchema", "true").parquet(out).schema
    db = new_database(spark)
    table = f"{db}.processed"
    register_table(spark, table, inferred, "parquet", out)
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, is_partition boolean")


def schema_changes(old: T.StructType, new: T.StructType) -> list[tuple[str, str, str | None, str | None]]:
    """Leaf paths added, removed or changed in type between two schemas."""
    a, b = dict(leaf_paths(old)), dict(leaf_paths(new))
    out = []
    for p in sorted(set(a) | set(b)):
        if p not in a:
            out.append((p, "added", None, b[p]))
        elif p not in b:
            out.append((p, "removed", a[p], None))
        elif a[p] != b[p]:
            out.append((p, "type_changed", a[p], b[p]))
    return out


def evolve_table(spark: SparkSession, table: str, new: T.StructType, location: str) -> T.StructType:
    """Apply added fields to a cataloged raw table; keep removed ones and old types.

    File tables reject nested column changes in place, so the external table is
    dropped and recreated over the same files (which survive), then its partitions
    are registered again.
    """
    with case_sensitive(spark):
        old = data_schema(spark.table(table).schema)
    merged, days = merge_added(old, new), table_partitions(spark, table).collect()
    register_table(spark, table, merged, "json", location, options=RAW_OPTIONS, recover=False)
    sync_partitions(spark, table, map(tuple, days))
    return merged


def schema_evolution_log(spark: SparkSession, tables_dir: str, cutoff: str = "2026-02-15T00:00:00Z") -> DataFrame:
    """Catalog what landed before ``cutoff``, then what came later; evolve the table, log changes.

    Both schemas come from one pass over the log. The later records' added fields are applied to
    the table, removed fields and type changes are logged only, and partitions that appeared or
    vanished between the crawls go to a partition log.
    """
    from obslake.sources.tables import landings

    log = newest_deliveries(landings(spark, tables_dir)).withColumn("early", F.col("landed_at") < F.to_timestamp(F.lit(cutoff)))
    schemas = infer_schemas(log, "early")
    old, new = (schemas.get(early, T.StructType([])) for early in (True, False))
    base = run_folder(spark, "crawl")
    zone, table = base + "/raw", f"{new_database(spark)}.raw"
    register_table(spark, table, old, "json", zone, options=RAW_OPTIONS, recover=False)
    days = listed_days(log.where("early"))
    sync_partitions(spark, table, days)
    evolve_table(spark, table, new, zone)
    appeared, vanished = sync_partitions(spark, table, {*days, *listed_days(log.where("not early"))})
    spark.createDataFrame(
        [(*p, "appeared") for p in appeared] + [(*p, "vanished") for p in vanished], "year string, month string, day string, change string"
    ).write.parquet(base + "/partition_log")
    spark.createDataFrame(schema_changes(old, new), "path string, change string, old_type string, new_type string").write.parquet(base + "/schema_log")
    return spark.read.parquet(base + "/schema_log")


def expose_schema(spark: SparkSession, database: str, alias: str) -> list[str]:
    """Create ``alias`` (if absent) holding one view per table of ``database``; no copies."""
    if not spark.catalog.databaseExists(alias):
        create_database(spark, alias)
    names = [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]
    for name in names:
        spark.sql(f"CREATE OR REPLACE VIEW {alias}.{name} AS SELECT * FROM {database}.{name}")
    return names


def expose_schema_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog the processed zone, expose it under an alias and ask for the latest row there."""
    from obslake.operators.ranking import latest
    from obslake.plans.refresh import refresh
    from obslake.schemas import OBSERVATION_COLUMNS
    from obslake.sources.tables import landings

    out = run_folder(spark, "processed")
    db = new_database(spark)
    refresh(spark, landings(spark, tables_dir), out, f"{db}.processed")
    alias = db + "_alias"
    expose_schema(spark, db, alias)
    expose_schema(spark, db, alias)
    if not spark.catalog.databaseExists(alias):
        raise RuntimeError(f"alias database {alias} was not created")
    return latest(spark.table(f"{alias}.processed").select(*OBSERVATION_COLUMNS))
