"""Chat messages with tool calls, linked to their results and written as canonical JSON.

A message's text is plain text or a JSON object, white space around it allowed. An assistant's object may hold ``tool_calls``:
an array of ``{"id", "name", "arguments"}``; a tool's object has ``tool_call_id`` and ``content``.
All of it is joins and expressions that Spark compiles; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CALLS = "array<struct<id:string,name:string,arguments:variant>>"
# Names that Spark gives to the type of a JSON value, for each type that a schema may ask for.
_TYPES = {"string": ("STRING",), "integer": ("BIGINT",), "number": ("BIGINT", "DOUBLE", "DECIMAL"), "boolean": ("BOOLEAN",), "array": ("ARRAY",), "object": ("OBJECT",)}


def _problems(name: Column, arguments: Column, tools: dict[str, dict[str, str]]) -> Column:
    """What is wrong with a call's arguments by its tool's schema; empty if nothing is.

    A schema maps parameters to types; a type that ends with ``?`` may be left out.
    """
    given = F.coalesce(F.json_object_keys(F.to_json(arguments)), F.array().cast("array<string>"))
    found = F.array(F.lit("unknown tool"))
    for tool, parameters in tools.items():
        checks = [F.transform(F.array_sort(F.array_except(given, F.array(*map(F.lit, parameters)).cast("array<string>"))), lambda k: F.concat(F.lit("unknown "), k))]
        for parameter, kind in sorted(parameters.items()):
            value = F.schema_of_variant(F.try_variant_get(arguments, f"$['{parameter}']", "variant"))
            fits = F.regexp_extract(value, "^[A-Z]+", 0).isin(*_TYPES[kind.rstrip("?")])
            missing = F.lit(None) if kind.endswith("?") else F.lit(f"missing {parameter}")
            wrong = F.when(~F.array_contains(given, parameter), missing).when(~fits, F.lit(f"{parameter} is no {kind.rstrip('?')}"))
            checks.append(F.array_compact(F.array(wrong.cast("string"))))
        found = F.when(name == tool, F.concat(*checks)).otherwise(found)
    return found


def link_tool_calls(messages: DataFrame, tools: dict[str, dict[str, str]]) -> DataFrame:
    """One row per message, call and result, in an order where results follow their calls.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns
    conv_id, position (sort by it: turn, number of the call, kind), kind (message, call or result),
    call_id, linked (a call has a result, a result has a call), problems (of a call's arguments by
    ``tools``) and json (the canonical form: keys sorted, no white space).

    A result that came before its call moves right behind it. Of calls that share an id in a
    conversation the first counts as the one answered. Text that is no such JSON, empty or null
    is a plain message. Repeated rows stay repeated.
    """
    text = F.when(F.col("text").rlike(r"^\s*\{"), F.try_parse_json("text"))
    rows = messages.select("conv_id", "turn", "role", "text", text.alias("body"))
    called = F.when(F.col("role") == "assistant", F.try_variant_get("body", "$.tool_calls", _CALLS))
    answered = F.when(F.col("role") == "tool", F.try_variant_get("body", "$.tool_call_id", "string"))
    rows = rows.withColumn("calls", called).withColumn("call_id", answered)

    is_call = F.col("calls").isNotNull()
    said = F.when(is_call, F.try_variant_get("body", "$.content", "string")).otherwise(F.col("text"))
    plain = rows.where("call_id is null").where(~is_call | said.isNotNull()).select(
        "conv_id", F.struct("turn", F.lit(-1).alias("call"), F.lit(0).alias("step")).alias("position"), F.lit("message").alias("kind"), F.lit(None).cast("string").alias("call_id"),
        F.lit(None).cast("boolean").alias("linked"), F.lit(None).cast("array<string>").alias("problems"), F.to_json(F.struct(said.alias("content"), "role"), {"ignoreNullFields": "false"}).alias("json"),
    )
    calls = rows.select("conv_id", "turn", F.posexplode("calls").alias("call", "it")).select("conv_id", "turn", "call", F.col("it.id").alias("call_id"), F.col("it.name").alias("name"), F.col("it.arguments").alias("arguments"))
    results = rows.where("call_id is not null").select("conv_id", "turn", "call_id", F.try_variant_get("body", "$.content", "variant").alias("content"))

    # Both sides are reduced to one row per id before they meet, so no id makes more rows than it has.
    key = ["conv_id", "call_id"]
    first_call = calls.groupBy(key).agg(F.min(F.struct("turn", "call")).alias("asked"))
    has_result = results.groupBy(key).agg(F.lit(True).alias("linked"))
    called = calls.join(has_result.hint("shuffle_hash"), key, "left").select(
        "conv_id", F.struct("turn", "call", F.lit(1).alias("step")).alias("position"), F.lit("call").alias("kind"), "call_id",
        F.coalesce("linked", F.lit(False)).alias("linked"), _problems(F.col("name"), F.col("arguments"), tools).alias("problems"),
        F.to_json(F.struct("arguments", F.col("call_id").alias("id"), "name"), {"ignoreNullFields": "false"}).alias("json"),
    )
    early = F.col("asked.turn") >= F.col("turn")
    answers = results.join(first_call.hint("shuffle_hash"), key, "left").select(
        "conv_id",
        F.struct(
            F.when(early, F.col("asked.turn")).otherwise(F.col("turn")).alias("turn"), F.when(early, F.col("asked.call")).otherwise(-1).alias("call"), F.when(early, 2).otherwise(0).alias("step")
        ).alias("position"),
        F.lit("result").alias("kind"), "call_id", F.col("asked").isNotNull().alias("linked"), F.lit(None).cast("array<string>").alias("problems"),
        F.to_json(F.struct("content", F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id")), {"ignoreNullFields": "false"}).alias("json"),
    )
    return plain.unionByName(called).unionByName(answers)
