"""Link tool calls in conversations to their results and write them as canonical JSON.

Everything is joins, aggregates and built-in functions: results are joined to
calls by identifier, calls get a depth that puts each after the calls whose
results it needs, and arguments are checked against the tool's parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tidemart.session import staged


KEY = ["conv_id", "call_id"]


def depths(calls: DataFrame) -> DataFrame:
    """The depth of each call (conv_id, call_id, needs): 0 without needs, else
    one more than the deepest call it needs; null for calls in or behind a cycle.

    Needs that no call answers to don't count. Each round settles all calls
    whose needs are settled, so there are as many rounds as the longest chain.
    """
    nodes = calls.groupBy(KEY).agg(F.flatten(F.collect_set("needs")).alias("needs"))
    known = nodes.select("conv_id", F.col("call_id").alias("need"))
    waits = staged(nodes.select(*KEY, F.explode("needs").alias("need")).distinct().join(known, ["conv_id", "need"])
                   .withColumn("below", F.lit(None).cast("int")), "needs")
    done = staged(nodes.select(KEY).join(waits.select(KEY).distinct(), KEY, "left_anti").withColumn("depth", F.lit(0)), "depths")
    settled = done
    while not waits.isEmpty() and not done.isEmpty():
        reached = done.select("conv_id", F.col("call_id").alias("need"), F.col("depth").alias("reached"))
        waits = staged(waits.join(reached, ["conv_id", "need"], "left").select(
            *KEY, "need", F.coalesce("below", "reached").alias("below")), "needs")
        state = waits.groupBy(KEY).agg(F.max("below").alias("below"), F.max(F.col("below").isNull()).alias("open"))
        done = staged(state.where("not open").select(*KEY, (F.col("below") + 1).alias("depth")), "depths")
        settled = settled.union(done)
        waits = staged(waits.join(done.select(KEY), KEY, "left_anti"), "needs")
    return nodes.select(KEY).join(settled, KEY, "left")


def _valid(arguments: Column, parameters: Column) -> Column:
    """Whether JSON ``arguments`` are an object with every required parameter, each of its type, and no others."""
    given = F.from_json(arguments, "map<string,variant>")
    kind = lambda v: F.regexp_extract(F.schema_of_variant(v), r"^\w+", 0)
    name = lambda k: F.when(k == "BIGINT", "integer").when(k.isin("DOUBLE", "DECIMAL", "FLOAT"), "number").when(
        k == "STRING", "string").when(k == "BOOLEAN", "boolean").when(k == "ARRAY", "array").when(k == "OBJECT", "object").otherwise("null")
    fits = lambda p: F.when(F.map_contains_key(given, p["name"]), (name(kind(given[p["name"]])) == p["type"]) | (
        (p["type"] == "number") & (kind(given[p["name"]]) == "BIGINT"))).otherwise(~p["required"])
    names = F.transform(parameters, lambda p: p["name"])
    return F.coalesce(F.forall(parameters, fits) & (F.size(F.array_except(F.map_keys(given), names)) == 0), F.lit(False))


def link_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call and per result: (conv_id, call_id, kind, depth, turn, status, message).

    ``calls`` has conv_id, turn, call_id, tool, arguments (JSON) and needs
    (identifiers of calls whose results it uses); ``results`` has conv_id,
    turn, call_id and content; ``tools`` has tool and parameters, an array of
    (name, type, required), one row per tool. Sorted by depth, turn, kind and
    call_id, a conversation has every call before its result and after the
    results it needs.

    ``status`` of a call is ``ok``, ``unanswered``, ``invalid`` (unknown tool,
    arguments that are no JSON object or break the tool's parameters),
    ``cyclic`` or ``repeated`` (its identifier was used before); of a result
    ``ok``, ``orphan`` (no such call) or ``repeated``. ``message`` is JSON with
    sorted keys and no spaces. Of rows with equal identifiers the first by turn
    counts. Rows with a null conversation or identifier are linked to nothing.
    Other columns are left out.
    """
    calls = calls.select(*KEY, "turn", "tool", "arguments", "needs")
    results = results.select(*KEY, "turn", "content")
    first = lambda df: df.groupBy(KEY).agg(F.min("turn").alias("first_turn"))
    answered = first(results).select(*KEY, F.col("first_turn").alias("answer_turn"))
    known = tools.select("tool", "parameters").dropDuplicates(["tool"])
    order = depths(calls.where("conv_id is not null and call_id is not null").select(*KEY, F.coalesce("needs", F.array()).alias("needs")))
    parsed = F.try_parse_json("arguments")
    linked = calls.join(first(calls), KEY, "left").join(answered, KEY, "left").join(order, KEY, "left").join(known, "tool", "left")
    status = (F.when(F.col("turn") > F.col("first_turn"), "repeated")
              .when(F.col("parameters").isNull() | parsed.isNull() | ~_valid(F.when(parsed.isNotNull(), F.col("arguments")), F.col("parameters")), "invalid")
              .when(F.col("depth").isNull() & F.col("call_id").isNotNull() & F.col("conv_id").isNotNull(), "cyclic")
              .when(F.col("answer_turn").isNull(), "unanswered").otherwise("ok"))
    quoted = lambda c: F.coalesce(F.to_json(F.col(c).cast("string").cast("variant")), F.lit("null"))
    call = F.concat(F.lit('{"arguments":'), F.coalesce(F.to_json(parsed), quoted("arguments")), F.lit(',"id":'), quoted("call_id"),
                    F.lit(',"name":'), quoted("tool"), F.lit(',"type":"call"}'))
    made = linked.select(*KEY, F.lit("call").alias("kind"), F.col("depth").cast("int").alias("depth"), "turn", status.alias("status"), call.alias("message"))
    answers = results.join(answered, KEY, "left").join(order.withColumn("called", F.lit(True)), KEY, "left")
    state = F.when(F.col("called").isNull(), "orphan").when(F.col("turn") > F.col("answer_turn"), "repeated").otherwise("ok")
    reply = F.concat(F.lit('{"content":'), quoted("content"), F.lit(',"id":'), quoted("call_id"), F.lit(',"type":"result"}'))
    return made.unionByName(answers.select(*KEY, F.lit("result").alias("kind"), F.col("depth").cast("int").alias("depth"), "turn", state.alias("status"), reply.alias("message")))
