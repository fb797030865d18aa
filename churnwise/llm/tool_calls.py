"""Link tool calls of conversations to their results and write them as canonical JSON.

Calls and results arrive as separate rows and are joined by identifier. A call
may use the result of another one: an argument whose value is
``{"$result": "<call id>"}``. Calls are ordered so that each one follows those it
uses, their arguments are checked against the tool's schema, and every call
becomes one JSON record that is equal for equal content.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.json_schema import canonical, fault, refuse_unknown
from churnwise.session import materialize

def used_results(value: object) -> Iterator[str]:
    """Identifiers of the calls whose results a value refers to."""
    if isinstance(value, dict) and value.keys() == {"$result"}:
        yield str(value["$result"])
    elif isinstance(value, (dict, list)):
        for part in value.values() if isinstance(value, dict) else value:
            yield from used_results(part)


def _parse(text: str | None) -> object:
    try:
        return json.loads(text or "{}")
    except (ValueError, RecursionError):
        return None


def _order(calls: DataFrame) -> DataFrame:
    """Number the calls of each conversation from 0 so that every call comes after those it uses.

    Each round numbers the calls whose used calls all have a number; calls left
    in a circle, or that use an unknown one, get null. There are as many rounds
    as calls in the longest chain.
    """
    needs = materialize(calls.select("conv_id", "call_id", F.explode("uses").alias("need")).distinct())
    free = calls.where(F.size("uses") == 0).select("conv_id", "call_id", F.lit(0).alias("step"))
    done, level = materialize(free), 0
    while not needs.isEmpty():
        level += 1
        known = done.select(F.col("conv_id").alias("c"), F.col("call_id").alias("k"))
        met = needs.join(known, (F.col("conv_id") == F.col("c")) & (F.col("need") == F.col("k")), "left")
        ready = met.groupBy("conv_id", "call_id").agg(F.count("*").alias("n"), F.count("k").alias("met")).where("n = met")
        ready = materialize(ready.select("conv_id", "call_id", F.lit(level).alias("step")))
        if ready.isEmpty():
            break
        done = done.unionByName(ready)
        needs = materialize(needs.join(ready, ["conv_id", "call_id"], "left_anti"))
    return done


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row for each different call of each conversation, and for each result without a call.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` (JSON text),
    ``results`` has ``conv_id, turn, call_id, content``; other columns are not
    read. ``schemas`` holds the JSON schema of each tool's arguments; a keyword
    that can't be checked raises ``ValueError``.

    Returns ``conv_id``, ``call_id``, ``turn``, ``step`` (calls with a smaller step
    come first), ``status``, ``detail`` and ``record`` (canonical JSON). Status is
    ``ok``, ``invalid`` (``detail`` says what breaks the schema), ``unanswered``,
    ``orphan`` (a result without a call), ``unordered`` (uses an unknown call,
    or itself in a circle; its step is null) or ``conflicting`` (an earlier, different
    call has the same identifier, and with it step and result). Equal calls are one row
    and ``repeats`` says how many there were; of several results the earliest counts, so a
    conversation that was stored many times is never multiplied. Rows without
    conversation or identifier are left out, as nothing can be linked to them.
    Empty tables give no rows.
    """
    key = ["conv_id", "call_id"]
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    for name, schema in schemas.items():
        refuse_unknown(schema, name)
    calls = calls.where(named).groupBy(*key, "name", "arguments").agg(F.min("turn").alias("turn"), F.count("*").alias("repeats"))
    calls = calls.select(*key, F.struct("turn", "name", "arguments").alias("call"), "repeats")
    first = calls.groupBy(*key).agg(F.min("call").alias("first"))
    calls = calls.join(first, key).withColumn("leads", F.col("call").eqNullSafe(F.col("first")))
    results = results.where(named).groupBy(*key).agg(F.min(F.struct("turn", "content")).alias("result"))

    @F.pandas_udf("uses array<string>, canonical string, fault string")
    def read(names: pd.Series, arguments: pd.Series) -> pd.DataFrame:
        rows = []
        for name, text in zip(names, arguments):
            value = _parse(text)
            if value is None or not isinstance(value, dict):
                rows.append(([], canonical(text), "arguments: not a JSON object"))
            elif name not in schemas:
                rows.append((sorted(set(used_results(value))), canonical(value), "no such tool"))
            else:
                rows.append((sorted(set(used_results(value))), canonical(value), fault(value, schemas[name])))
        return pd.DataFrame(rows, columns=["uses", "canonical", "fault"])

    parsed = materialize(calls.select(*key, "call.turn", "call.name", "repeats", "leads", read("call.name", "call.arguments").alias("a"))
                         .select(*key, "turn", "name", "repeats", "leads", "a.*"))
    leading = parsed.where("leads")
    linked = leading.join(_order(leading), key, "left").join(results, key, "full_outer").unionByName(
        parsed.where("NOT leads"), allowMissingColumns=True)
    status = (F.when(F.col("repeats").isNull(), "orphan").when(~F.col("leads"), "conflicting").when(F.col("fault").isNotNull(), "invalid")
              .when(F.col("step").isNull(), "unordered").when(F.col("result").isNull(), "unanswered").otherwise("ok"))

    @F.pandas_udf("string")
    def write(ids: pd.Series, names: pd.Series, arguments: pd.Series, contents: pd.Series) -> pd.Series:
        return pd.Series([canonical({"id": i, "name": n, "arguments": _parse(a), "result": c})
                          for i, n, a, c in zip(ids, names, arguments, contents)], dtype=object)

    return linked.select(*key, F.coalesce("turn", "result.turn").alias("turn"), "step", status.alias("status"), F.col("fault").alias("detail"),
                         F.coalesce("repeats", F.lit(0)).alias("repeats"),
                         write("call_id", "name", "canonical", "result.content").alias("record"))
