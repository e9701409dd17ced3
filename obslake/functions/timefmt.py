"""ISO-8601 ingest-time text.

Envelope times are written as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+HH:MM``. ``iso_utc_text``
formats an instant the way the ingest step writes it (UTC, ``+00:00``, six fraction
digits or none at a whole second); ``parse_instant`` reads any offset back to one UTC
instant. All expressions are native; the session time zone must be UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: date, 'T', time, optional fraction of 1 to 6 digits, numeric offset.
ISO_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}:\d{2}$"
_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def iso_utc_text(ts: Column) -> Column:
    """UTC ISO-8601 text with '+00:00'; '.ffffff' dropped when the microsecond is 0."""
    body = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.concat(F.regexp_replace(body, r"\.000000$", ""), F.lit("+00:00"))


def parse_instant(text: Column) -> Column:
    """The instant of ISO-8601 text, honouring its offset; null when it does not read."""
    return F.when(text.rlike(ISO_TEXT), F.try_to_timestamp(text, F.lit(_ISO_FORMAT)))


def offset_minutes(text: Column) -> Column:
    """The text's UTC offset in minutes ('+05:30' gives 330); null when it does not read."""
    off = F.substring(text, -6, 6)
    minutes = F.substring(off, 2, 2).cast("int") * 60 + F.substring(off, 5, 2).cast("int")
    signed = F.when(F.substring(off, 1, 1) == "-", -minutes).otherwise(minutes)
    return F.when(parse_instant(text).isNotNull(), signed)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC (session time zone is UTC)."""
    return F.to_date(ts)


def date_dirs(ts: Column) -> tuple[Column, Column, Column]:
    """Zero-padded ``year``, ``month``, ``day`` directory values of an instant in UTC."""
    return F.date_format(ts, "yyyy"), F.date_format(ts, "MM"), F.date_format(ts, "dd")


def dir_date(year: Column, month: Column, day: Column) -> Column:
    """The date named by zero-padded directory strings."""
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")
