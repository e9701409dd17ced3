"""Fetch attempts: outcome classification and response-body decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.functions import jsonvals as J
from obslake.functions.timefmt import date_dirs, iso_utc_text

BODY_FIELDS = ("latitude", "longitude", "elevation", "current")
OUTCOMES = ("ok", "timeout", "network", "http", "bad_body")


def parse_body(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_b`` (top-level body fields as variants) and ``is_json`` (body is an object)."""
    parsed = J.parse_object(F.col(body), J.object_schema(*BODY_FIELDS))
    return df.withColumn("_b", parsed).withColumn("is_json", J.is_object(F.col("_b"), F.col(body)))


def body_number(field: str, path: str = "") -> Column:
    v = F.when(F.col("is_json"), F.col("_b")[field])
    return J.number_at(v, path) if path else J.as_number(v)


def is_success(status: Column) -> Column:
    return status.between(200, 299)


def outcome() -> Column:
    """'timeout', 'network', 'http', 'bad_body' or 'ok' for a parsed fetch attempt."""
    status = F.col("status_code")
    return (
        F.when(status.isNull() & F.lower(F.col("error")).contains("timed out"), "timeout")
        .when(status.isNull(), "network")
        .when(~is_success(status), "http")
        .when(~F.col("is_json"), "bad_body")
        .otherwise("ok")
    )


def landable() -> Column:
    """An attempt lands when it succeeded and its body is a JSON object."""
    return F.coalesce(is_success(F.col("status_code")) & F.col("is_json"), F.lit(False))


def json_string(col: Column) -> Column:
    """A value as a JSON string literal (``null`` for null)."""
    return F.regexp_extract(F.to_json(F.array(col)), r"^\[(.*)\]$", 1)


def envelope_json(ingested_at: Column, source: Column, body: Column) -> Column:
    """The landed envelope as one line of JSON, the payload spliced in verbatim.

    Splicing keeps every payload field and number exactly as the API sent it (a
    re-encoding could turn ``55.0`` into ``55``). Line breaks can only be white space
    in valid JSON, so they become spaces to keep one record per line.
    """
    return F.concat(
        F.lit('{"ingested_at": '), json_string(ingested_at),
        F.lit(', "source": '), json_string(source),
        F.lit(', "payload": '), F.regexp_replace(body, r"[\r\n]+", " "), F.lit("}"),
    )


def envelope_payload(line: Column) -> Column:
    """The payload's text in a line that ``envelope_json`` made."""
    text = r'(?:null|"(?:[^"\\]|\\.)*")'
    return F.regexp_extract(line, r'(?s)^\{"ingested_at": ' + text + r', "source": ' + text + r', "payload": (.*)\}$', 1)


def landing_columns(ts: Column, prefix: str = "raw") -> list[Column]:
    """``ingested_at`` text, zero-padded ``year``/``month``/``day`` and ``landing_key``."""
    text = iso_utc_text(ts)
    y, m, d = date_dirs(ts)
    key = F.concat(
        F.lit(prefix + "/year="), y, F.lit("/month="), m, F.lit("/day="), d, F.lit("/"), text, F.lit(".json")
    )
    return [text.alias("ingested_at"), y.alias("year"), m.alias("month"), d.alias("day"), key.alias("landing_key")]
