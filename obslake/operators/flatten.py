"""Flatten raw records to observations, and validate them.

``parse_records`` parses each record line once into variant envelope fields. The
flatten then projects the mapped leaves: ``ingested_at`` text from the envelope, and
one double per mapped payload path. Integers widen to double; missing, null and
non-number values give null; a line that is not a JSON object gives nulls everywhere.
Nothing is rounded or converted between units.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.functions import jsonvals as J
from obslake.functions.timefmt import parse_instant
from obslake.schemas import OBSERVATION_COLUMNS, WEATHER

ENV = "_env"

REASONS = ("not_json", "missing_payload", "missing_ingested_at", "bad_value")


def parse_records(recs: DataFrame, line: str = "line") -> DataFrame:
    """Add the parsed envelope ``_env`` and the flag ``is_json`` (line is a JSON object)."""
    parsed = J.parse_object(F.col(line), J.ENVELOPE_SCHEMA)
    return recs.withColumn(ENV, parsed).withColumn("is_json", J.is_object(F.col(ENV), F.col(line)))


def _env(field: str) -> Column:
    return F.when(F.col("is_json"), F.col(ENV)[field])


def envelope_text(field: str) -> Column:
    """An envelope field as text (null unless it is a JSON string)."""
    return J.as_text(_env(field))


def payload() -> Column:
    return _env("payload")


def payload_number(path: str) -> Column:
    return J.number_at(payload(), path)


def observation_columns(mapping: dict[str, str] = WEATHER) -> list[Column]:
    """The ``ingested_at`` text column followed by one double per mapped payload path."""
    cols = [envelope_text("ingested_at").alias("ingested_at")]
    cols += [payload_number(path).alias(name) for name, path in mapping.items()]
    return cols


def flatten(parsed: DataFrame, mapping: dict[str, str] = WEATHER, keep: tuple[str, ...] = ()) -> DataFrame:
    """Observation columns of parsed records, one row out per record in, plus ``keep``."""
    return parsed.select(*keep, *observation_columns(mapping))


def observations(recs: DataFrame, mapping: dict[str, str] = WEATHER, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse and flatten raw records."""
    return flatten(parse_records(recs), mapping, keep)


def current_values(log: DataFrame, values: Callable[[Column], dict[str, Column]], keep: tuple[str, ...] = (), newest: Column | None = None) -> DataFrame:
    """What ``values`` takes from the envelope of every record of a landing log's current objects.

    ``keep`` names columns of the log, or ``line_no``, to return as well. Each row is reduced to
    these values before the latest one per key is picked, so they are shuffled, not whole bodies.
    ``newest`` tells which delivery is the latest, by default the greatest ``landed_at``.
    """
    names = []

    def named(found: dict[str, Column]) -> list[Column]:
        names[:] = found
        return [value.alias(name) for name, value in found.items()]

    def record(line: Column, at: Column) -> Column:
        parsed = F.transform(F.array(J.parse_object(line, J.ENVELOPE_SCHEMA)), lambda env: F.struct((at + 1).alias("line_no"), *named(values(env))))[0]
        return F.when(line.rlike(r"\S"), parsed)

    found = F.array_compact(F.transform(F.split("body", "\n", -1), record))
    kept = [c for c in keep if c not in ("line_no", "landing_key")]
    order = F.col("landed_at") if newest is None else newest
    current = log.select("landing_key", *kept, order.alias("_order"), found.alias("found")).groupBy("landing_key").agg(F.max_by(F.struct(*kept, "found"), "_order").alias("o"))
    rows = current.select("landing_key", *[F.col("o")[c].alias(c) for c in kept], F.explode(F.col("o.found")).alias("r"))
    return rows.select(*[F.col("r.line_no").alias("line_no") if c == "line_no" else F.col(c) for c in keep], *[F.col("r")[name].alias(name) for name in names])


def current_observations(log: DataFrame, mapping: dict[str, str] = WEATHER, keep: tuple[str, ...] = ()) -> DataFrame:
    """Observations of every current object of a landing log, with ``keep`` of its columns or ``line_no``."""
    return current_values(log, lambda env: observed(env, mapping), keep)


def observed(env: Column, mapping: dict[str, str] = WEATHER) -> dict[str, Column]:
    """The observation columns of an envelope."""
    return {"ingested_at": J.as_text(env["ingested_at"])} | {name: J.number_at(env["payload"], path) for name, path in mapping.items()}


def readable(env: Column) -> Column:
    """Whether the line that was parsed to this envelope is a JSON object."""
    return env[J.CORRUPT].isNull()


def current_validated(log: DataFrame, mapping: dict[str, str] = WEATHER, keep: tuple[str, ...] = ()) -> DataFrame:
    """Observations of every current object with their reject ``reason`` (null = accepted)."""
    return current_values(log, lambda env: observed(env, mapping) | {"reason": reject_reason(mapping, env, readable(env))}, keep)


def with_instant(obs: DataFrame, text: str = "ingested_at", name: str = "instant") -> DataFrame:
    """Add the UTC instant of the ISO-8601 ingest text (offset honoured)."""
    return obs.withColumn(name, parse_instant(F.col(text)))


def reject_reason(mapping: dict[str, str] = WEATHER, env: Column | None = None, is_json: Column | None = None) -> Column:
    """The first failed check of a parsed record, by default that of ``parse_records``, or null when it is accepted.

    ``not_json``: the line is not a JSON object; ``missing_payload``: payload absent,
    null or not an object; ``missing_ingested_at``: absent or null; ``bad_value``: a
    mapped coordinate or metric is present, non-null and not a number. A null, empty
    or absent ``current``, an empty payload, a missing source and extra fields pass.
    """
    env, is_json = F.col(ENV) if env is None else env, F.col("is_json") if is_json is None else is_json
    pl, ing = env["payload"], env["ingested_at"]
    bad = F.lit(False)
    for path in mapping.values():
        bad = bad | F.coalesce(J.present_not_number(J.leaf(pl, path)), F.lit(False))
    return (
        F.when(~is_json, F.lit("not_json"))
        .when(~F.coalesce(J.is_json_object(pl), F.lit(False)), "missing_payload")
        .when(ing.isNull() | (J.kind(ing) == "VOID"), "missing_ingested_at")
        .when(bad, "bad_value")
    )


def validated(recs: DataFrame, mapping: dict[str, str] = WEATHER, keep: tuple[str, ...] = ()) -> DataFrame:
    """Observation columns plus ``reason`` (null = accepted) for every record."""
    parsed = parse_records(recs)
    return parsed.select(*keep, *observation_columns(mapping), reject_reason(mapping).alias("reason"))


def split_accepted(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (without ``reason``) and rejected rows (with it)."""
    accepted = checked.where(F.col("reason").isNull()).drop("reason")
    rejected = checked.where(F.col("reason").isNotNull())
    return accepted, rejected


def fail_on_rejects(checked: DataFrame) -> DataFrame:
    """Strict mode: the job fails on the first rejected record."""
    return checked.withColumn(
        "reason",
        F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("rejected raw record: "), F.col("reason"))),
        ).cast("string"),
    )


OBS = list(OBSERVATION_COLUMNS)
