"""Chat formatting: links tool calls with their results.

Calls and results meet in a hash join on the conversation and the call's identifier.
Calls that use another call's result come after it; arguments are checked against
the tool's schema; and every linked call is written as canonical JSON, with sorted keys and no
spare white space, so equal calls give equal text.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import settle

#: A reference to another call's result inside arguments, such as "$call_3".
REFERENCE = r"\"\$([A-Za-z0-9_-]+)\""

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list}


def _number(text: str) -> float:
    """A number with a fraction or exponent; equal numbers are written alike, so 1.0 counts as 1."""
    value = float(text)
    if value in (float("inf"), float("-inf")):
        raise ValueError(f"{text} is too large")
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def read_json(text: str) -> object:
    """The value of a JSON text; NaN and Infinity are not JSON."""
    return json.loads(text, parse_float=_number, parse_constant=_no_number)


def write_json(value: object) -> str:
    """Canonical JSON.  Half of a surrogate pair, which UTF-8 can't hold, stays an escape."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def problem(arguments: str | None, schema: dict | None) -> str | None:
    """The first reason why arguments do not fit a tool's schema, or None.

    A schema has ``properties`` with a ``type`` each, and ``required`` names.  Other names are refused.  A
    reference to another call's result fits any type.
    """
    if schema is None:
        return "unknown_tool"
    try:
        values = read_json(arguments or "")
    except (ValueError, RecursionError):
        return "not_json"
    if not isinstance(values, dict):
        return "not_object"
    for name in schema.get("required", ()):
        if name not in values:
            return f"missing:{name}"
    for name, value in sorted(values.items()):
        wanted = schema.get("properties", {}).get(name)
        if wanted is None:
            return f"unexpected:{name}"
        if isinstance(value, str) and re.fullmatch(REFERENCE, f'"{value}"'):
            continue
        kind = wanted.get("type")
        if kind in TYPES and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind != "boolean"):
            return f"type:{name}"
    return None


def canonical(text: str | None) -> object:
    """The JSON value of a text, or the text itself where it isn't JSON."""
    try:
        return read_json(text) if text is not None else None
    except (ValueError, RecursionError):
        return text


def ordered(calls: DataFrame) -> DataFrame:
    """Adds ``step``: 0 for calls that need no other call of their conversation, else one more than
    the latest call they need.  It stays null in a cycle.  Takes one round for each step."""
    needs = settle(
        calls.select("conv_id", "call_id", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("needed"))
        .join(calls.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"])
    )
    placed = calls.select("conv_id", "call_id").join(needs, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(0))
    last = placed = settle(placed)
    open_needs, step = needs, 0
    while not last.isEmpty():
        step += 1
        met = last.select("conv_id", F.col("call_id").alias("needed"))
        touched = open_needs.join(met, ["conv_id", "needed"], "left_semi").select("conv_id", "call_id").distinct()
        open_needs = settle(open_needs.join(met, ["conv_id", "needed"], "left_anti"))
        last = settle(touched.join(open_needs, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(step)))
        placed = placed.union(last)
    return calls.join(placed, ["conv_id", "call_id"], "left")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call, with its result.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``tool`` and ``arguments``; ``results`` has ``conv_id``, ``turn``, ``call_id`` and ``content``.
    Of calls or results that repeat an identifier, the one of the earliest turn counts.  Rows
    without conversation or identifier link to nothing and are left out.

    Returns ``conv_id``, ``call_id``, ``turn``, ``step`` (see ``ordered``), ``linked``, ``problem`` and ``message``, the call and its
    result as canonical JSON.
    """
    keys = ["conv_id", "call_id"]
    first = lambda rows, *names: rows.dropna(subset=keys).groupBy(*keys).agg(F.min(F.struct("turn", *names)).alias("x")).select(*keys, "x.*")
    own = settle(first(calls, "tool", "arguments"))
    found = first(results, "content").select(*keys, "content", F.lit(True).alias("linked"))
    linked = ordered(own).join(found.hint("shuffle_hash"), keys, "left").withColumn("linked", F.coalesce("linked", F.lit(False)))

    def write(call_id: pd.Series, tool: pd.Series, arguments: pd.Series, content: pd.Series) -> pd.DataFrame:
        rows = []
        for one, name, given, result in zip(call_id, tool, arguments, content, strict=True):
            message = {"id": one, "tool": name, "arguments": canonical(given), "result": canonical(result)}
            rows.append((problem(given, schemas.get(name)), write_json(message)))
        return pd.DataFrame(rows, columns=["problem", "message"])

    text = lambda name: F.col(name).cast("string")
    written = F.pandas_udf(write, "problem string, message string")(text("call_id"), text("tool"), text("arguments"), text("content"))
    return linked.withColumn("written", written).select("conv_id", "call_id", "turn", "step", "linked", "written.*")
