"""Tool calls of conversations linked to their results, in an order that can be replayed.

Calls and results meet in a join on conversation and call id.  A call may take
an earlier call's result as an argument, so calls are ordered by what they
depend on.  Arguments are checked against the tool's schema, and each linked
call becomes one line of canonical JSON.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tasks import map_batches
from tessera.session import scratch_path

# An argument that stands for another call's result: {"$result": "<call id>"}.
REFERENCE = r'\{\s*"\$result"\s*:\s*"([^"\\]+)"\s*\}'
TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}


def canonical(value: object) -> str:
    """JSON with sorted keys and no spare white space, so equal values are equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parsed(text: str | None) -> object:
    """The value of a JSON text that can be written as JSON again.

    Raises ValueError or RecursionError for all others, such as numbers beyond
    a double, half a character pair, or nesting without end.
    """
    def finite(number: str) -> float:
        if not math.isfinite(value := float(number)):
            raise ValueError(f"{number} is no finite number")
        return value

    value = json.loads(text or "", parse_float=finite, parse_constant=finite)
    canonical(value).encode()
    return value


def fault(value: object, schema: Mapping, at: str = "arguments") -> str | None:
    """The first way in which a value breaks a schema, or None.

    Understands type, enum, properties, required, additionalProperties and
    items.  A reference to another call's result fits everywhere.
    """
    if isinstance(value, dict) and value.keys() == {"$result"}:
        return None
    kind = schema.get("type")
    if kind in ("integer", "number"):
        fits = isinstance(value, (int, float)) and not isinstance(value, bool) and (
            kind == "number" or isinstance(value, int) or value.is_integer())
    else:
        fits = kind is None or isinstance(value, TYPES[kind])
    if not fits:
        return f"{at} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not one of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name} is missing"
        for name in sorted(value):
            if name in known:
                if found := fault(value[name], known[name], f"{at}.{name}"):
                    return found
            elif not schema.get("additionalProperties", True):
                return f"{at}.{name} is unknown"
    if isinstance(value, list) and "items" in schema:
        return next((found for i, x in enumerate(value) if (found := fault(x, schema["items"], f"{at}[{i}]"))), None)
    return None


def levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``level``: 0 for calls that use no result, else
    one more than the highest level they use.

    A round per level joins only the calls still open, so there are as many
    rounds as the longest chain of results has calls.  Calls that depend on
    each other in a circle, or on a call that isn't there, get no row.
    """
    spark = calls.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "tool-calls")
        df.write.parquet(path)
        return spark.read.parquet(path)

    uses = stored(calls.select("conv_id", "call_id", F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(REFERENCE))).alias("uses")))
    level = 0
    done = uses.filter(F.coalesce(F.size("uses"), F.lit(0)) <= 0).select("conv_id", "call_id", F.lit(0).alias("level"))
    waiting = uses.filter(F.size("uses") > 0).select("conv_id", "call_id", F.explode("uses").alias("used"))
    newest = done
    while not waiting.isEmpty():
        level += 1
        settled = newest.select("conv_id", F.col("call_id").alias("used"), F.lit(True).alias("ready"))
        waiting = stored(waiting.join(settled, ["conv_id", "used"], "left")
                         .select("conv_id", "call_id", "used", F.coalesce("ready", F.lit(False)).alias("ready")))
        # Counts combine before the shuffle: one conversation may hold a third of all calls.
        state = waiting.groupBy("conv_id", "call_id").agg(F.bool_and("ready").alias("free"))
        newest = stored(state.filter("free").select("conv_id", "call_id", F.lit(level).alias("level")))
        if newest.isEmpty() and waiting.filter("ready").isEmpty():
            break
        waiting = waiting.filter("not ready").select("conv_id", "call_id", "used")
        done = done.union(newest)
    return done


def _first(rows: DataFrame, *cols: str) -> DataFrame:
    return (rows.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", *cols)).alias("first"))
            .select("conv_id", "call_id", "first.*"))


def link_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per tool call, and per result without a call.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text);
    ``results`` has conv_id, turn, call_id and content.  The outcome has
    conv_id, call_id, ``level`` (see ``levels``), turn, ``status`` and
    ``line``, canonical JSON of the linked call.  Sorted by level, turn and
    call_id, a conversation's calls come after those whose results they use.

    Of calls or results that repeat an id, the first turn counts, ties by
    content.  Status is the first that holds of: no_call, no_result,
    bad_arguments (not JSON, or against the schema), unknown_tool, unordered
    (circular or missing references), linked.  Rows without an id or
    conversation link to nothing.  Empty tables give empty results, other
    columns are ignored.
    """
    made = _first(calls.select("conv_id", "call_id", "turn", "name", "arguments").dropna(subset=["conv_id", "call_id"]), "name", "arguments")
    got = _first(results.select("conv_id", "call_id", "turn", "content").dropna(subset=["conv_id", "call_id"]), "content")
    made = made.withColumn("is_call", F.lit(True)).join(levels(made), ["conv_id", "call_id"], "left")
    got = got.select("conv_id", "call_id", F.col("turn").alias("result_turn"), "content", F.lit(True).alias("is_result"))
    loose_calls = calls.filter("conv_id is null or call_id is null").select(
        "conv_id", "call_id", "turn", "name", "arguments", F.lit(True).alias("is_call"))
    loose_results = results.filter("conv_id is null or call_id is null").select(
        "conv_id", "call_id", F.col("turn").alias("result_turn"), "content", F.lit(True).alias("is_result"))
    linked = (made.join(got, ["conv_id", "call_id"], "full")
              .unionByName(loose_calls, allowMissingColumns=True).unionByName(loose_results, allowMissingColumns=True))

    def serialise(batch: pa.RecordBatch) -> dict:
        rows = batch.to_pylist()
        done = [_line(r, schemas) for r in rows]
        return {"conv_id": batch.column("conv_id"), "call_id": batch.column("call_id"), "level": batch.column("level"),
                "turn": pa.array([r["turn"] if r["is_call"] else r["result_turn"] for r in rows], pa.int64()),
                "status": pa.array([s for s, _ in done], pa.string()), "line": pa.array([x for _, x in done], pa.string())}

    linked = linked.withColumns({"turn": F.col("turn").cast("bigint"), "result_turn": F.col("result_turn").cast("bigint")})
    kind = linked.schema["conv_id"].dataType.simpleString()
    return map_batches(linked, serialise, f"conv_id {kind}, call_id string, level int, turn bigint, status string, line string")


def _line(row: dict, schemas: Mapping[str, Mapping]) -> tuple[str, str]:
    text, problem = row["arguments"], None
    try:
        arguments = parsed(text)
    except (ValueError, RecursionError):
        arguments, problem = text, "arguments are not JSON"
    if not row["is_call"]:
        status = "no_call"
    elif not row["is_result"]:
        status = "no_result"
    elif problem := problem or fault(arguments, schemas.get(row["name"], {})):
        status = "bad_arguments"
    elif row["name"] not in schemas:
        status = "unknown_tool"
    else:
        status = "unordered" if row["level"] is None else "linked"
    line = {"arguments": arguments, "id": row["call_id"], "name": row["name"], "result": row["content"]}
    return status, canonical(line | ({"problem": problem} if status == "bad_arguments" else {}))
