"""Tool calls of chats, linked with their results, checked and written as canonical JSON.

All of it is Spark's own functions. Each call stays a row of its own, so a chat
of any length is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinion_pulse.session import cut_lineage, with_row_keys

#: An argument with this text stands for the result of the call whose id follows.
REFERENCE = r'"\$call:([^"]+)"'
KEY = ["conv_id", "call_id"]
#: How Spark names the kinds of JSON values.
KINDS = {"string": "^STRING", "integer": "^BIGINT", "number": "^(BIGINT|DECIMAL|DOUBLE)", "boolean": "^BOOLEAN", "array": "^ARRAY", "object": "^OBJECT"}


def _paired(calls: DataFrame, results: DataFrame) -> DataFrame:
    """A row for each ``call`` with its ``answer``, if it has one, and for each answer without a call.

    An id may come again in a later turn. Its calls up to the next result, and
    the results up to the next call, belong together: the results answer these
    calls in order, and the last of them if there are fewer results. Results
    before the first call come after the others of that call. ``n_calls`` is how
    many calls have the id; null for rows without an id or a chat.
    """
    calls = calls.select(*KEY, "turn", F.lit(0).alias("is_result"), F.struct("turn", "name", "arguments").alias("call"))
    results = results.select(*KEY, "turn", F.lit(1).alias("is_result"), F.struct("turn", "content").alias("answer"))
    rows = calls.unionByName(results, allowMissingColumns=True)
    has_id = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    of_id = Window.partitionBy(*KEY)
    in_order = of_id.orderBy("turn", "is_result", "call", "answer")
    named = rows.where(has_id).withColumn("opens", ((F.col("is_result") == 0) & (F.lag("is_result", 1, 1).over(in_order) == 1)).cast("int"))
    named = named.withColumns({"run": F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)), "n_calls": F.count("call").over(of_id)})
    named = named.withColumns({"early": F.col("run") == 0, "run": F.greatest("run", F.lit(1))})
    of_run = Window.partitionBy(*KEY, "run")
    answered = F.least(F.count("call").over(of_run), F.count("answer").over(of_run))
    place = F.row_number().over(of_run.orderBy("is_result", "early", "turn", "call", "answer"))
    named = named.withColumn("place", place - F.col("is_result") * answered)
    named = named.groupBy(*KEY, "run", "place").agg(*(F.first(c, True).alias(c) for c in ("call", "answer", "n_calls")))
    return named.drop("run").unionByName(rows.where(~has_id).select(*KEY, "call", "answer"), allowMissingColumns=True)


def _references(calls: DataFrame) -> DataFrame:
    """For each id that a call refers to, the latest ``target`` with that id up to the call's turn; null if there is none.

    A call that names its own id means an earlier one, or itself if there is none.
    """
    asked = calls.where("conv_id IS NOT NULL").select("_row", "conv_id", "call_id", "turn", F.explode(F.array_distinct("refers_to")).alias("other"))
    itself = F.coalesce(F.col("other") == F.col("call_id"), F.lit(False))
    asked = asked.select("_row", "conv_id", "other", "turn", F.when(itself, 0).otherwise(2).alias("kind"))
    targets = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL AND turn IS NOT NULL")
    targets = targets.select("conv_id", F.col("call_id").alias("other"), "turn", F.lit(1).alias("kind"), "place", F.struct("turn", "_row").alias("target"))
    before = Window.partitionBy("conv_id", "other").orderBy("turn", "kind", "place").rowsBetween(Window.unboundedPreceding, 0)
    found = asked.unionByName(targets, allowMissingColumns=True).withColumn("target", F.last("target", True).over(before)).where("_row IS NOT NULL")
    return found.withColumn("target", F.coalesce("target", F.when(F.col("kind") == 0, F.struct("turn", "_row")))).select("_row", "turn", "other", "target")


def _steps(calls: DataFrame, references: DataFrame) -> DataFrame:
    """``step`` of each call within its turn: 0, or one more than the calls of that turn that it refers to; none in a circle."""
    edges = references.where("target.turn = turn").select("_row", F.col("target._row").alias("other"))
    waiting = edges.select("_row").distinct()
    placed = cut_lineage(calls.select("_row").join(waiting, "_row", "left_anti").withColumn("step", F.lit(0)))
    step = 0
    while not edges.isEmpty():
        step += 1
        left = cut_lineage(edges.join(placed.select(F.col("_row").alias("other")), "other", "left_anti"))
        now = edges.select("_row").distinct().join(left.select("_row").distinct(), "_row", "left_anti")
        now = cut_lineage(now.withColumn("step", F.lit(step)))
        if now.isEmpty():
            break
        placed = placed.unionByName(now)
        edges = edges.join(now.select("_row"), "_row", "left_anti")
    return placed


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """A row for each call with its result, and for each result without a call.

    calls: ``conv_id``, ``turn``, ``call_id``, ``name`` and ``arguments`` as
    JSON. results: ``conv_id``, ``turn``, ``call_id`` and ``content``. tools:
    ``name``, ``parameter``, ``kind`` (string, integer, number, boolean, array or
    object) and ``required``. Every call and result is kept. Where an id comes
    again in a chat, calls and results are paired in the order of their turns.

    Ordered by ``turn``, ``step`` and ``call_id``, a call stands after all calls
    whose results its arguments name. ``problems`` lists what is wrong: ``no
    result``, ``no call``, ``repeated id`` for what is left over of an id with
    several calls or results, ``no id`` for a row without an id or a chat,
    ``result before call``, ``unknown tool``, ``not an object``, ``missing: p``, ``wrong kind: p``, ``unknown argument: p``,
    ``refers to: id`` for a call that is missing or later, and ``circular``.
    ``record`` is the canonical JSON: no spaces, keys sorted at every depth.
    """
    found = F.regexp_extract_all("call.arguments", F.lit(REFERENCE), 1)
    paired = with_row_keys(_paired(calls, results).withColumn("refers_to", F.coalesce(found, F.array().cast("array<string>"))))
    calls = paired.where("call IS NOT NULL").select("_row", *KEY, "call.*", "answer", "n_calls", "place", "refers_to")
    known = tools.where("name IS NOT NULL AND parameter IS NOT NULL").groupBy("name").agg(
        F.array_sort(F.collect_set(F.struct("parameter", "kind", F.coalesce("required", F.lit(False)).alias("required")))).alias("parameters")
    )
    references = cut_lineage(_references(calls))
    lost = references.where("target IS NULL").groupBy("_row").agg(F.collect_set("other").alias("lost"))
    rows = calls.join(_steps(calls, references), "_row", "left").join(lost, "_row", "left").join(known, "name", "left")
    rows = rows.withColumn("lost", F.array_sort(F.when(F.col("conv_id").isNull(), F.array_distinct("refers_to")).otherwise(F.col("lost"))))
    # Arguments that are no JSON stay as they are, as one string.
    rows = rows.withColumn("value", F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant")))
    is_object = F.coalesce(F.schema_of_variant("value").startswith("OBJECT"), F.lit(False))
    given = F.when(is_object, F.json_object_keys(F.to_json("value"))).otherwise(F.array().cast("array<string>"))
    by_name = F.when(is_object, F.try_variant_get("value", "$", "map<string,variant>"))
    rows = rows.withColumns({"given": given, "is_object": is_object, "by_name": by_name})

    def kind_fits(parameter):
        found, kind = F.schema_of_variant(F.try_element_at("by_name", parameter["parameter"])), parameter["kind"]
        wanted = F.lit(None).cast("string")
        for name, pattern in KINDS.items():
            wanted = F.when(kind == name, pattern).otherwise(wanted)
        return wanted.isNull() | F.rlike(found, wanted)

    def listed(condition, text):
        return F.when(F.coalesce(condition, F.lit(False)), F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))

    def named(prefix, parameters):
        return F.transform(F.coalesce(parameters, F.array().cast("array<string>")), lambda p: F.concat(F.lit(prefix), p))

    checked = F.col("parameters").isNotNull() & F.col("is_object")
    missing = F.filter("parameters", lambda p: p["required"] & ~F.array_contains("given", p["parameter"]))
    wrong = F.filter("parameters", lambda p: F.array_contains("given", p["parameter"]) & ~F.coalesce(kind_fits(p), F.lit(False)))
    problems = F.concat(
        listed(F.col("answer").isNull(), "no result"),
        listed(F.col("answer").isNull() & (F.col("n_calls") > 1), "repeated id"),
        listed(F.col("n_calls").isNull(), "no id"),
        listed(F.col("answer.turn") < F.col("turn"), "result before call"),
        listed(F.col("parameters").isNull(), "unknown tool"),
        listed(~F.col("is_object"), "not an object"),
        named("missing: ", F.when(checked, F.transform(missing, lambda p: p["parameter"]))),
        named("wrong kind: ", F.when(checked, F.transform(wrong, lambda p: p["parameter"]))),
        named("unknown argument: ", F.when(checked, F.array_except("given", F.transform("parameters", lambda p: p["parameter"])))),
        named("refers to: ", F.col("lost")),
        listed(F.col("step").isNull(), "circular"),
    )
    linked = rows.select(*KEY, "turn", "step", "name", "value", F.col("answer.content").alias("result"), problems.alias("problems"))
    problem = F.when(F.col("n_calls").isNull(), "no id").when(F.col("n_calls") > 0, "repeated id").otherwise("no call")
    orphans = paired.where("call IS NULL").select(
        *KEY, F.col("answer.turn").alias("turn"), F.lit(0).alias("step"), F.lit(None).cast("string").alias("name"),
        F.try_parse_json(F.lit(None).cast("string")).alias("value"), F.col("answer.content").alias("result"), F.array(problem).alias("problems"),
    )
    record = F.to_json(F.struct(F.col("value").alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    return linked.unionByName(orphans).select(*KEY, "turn", "step", "name", (F.size("problems") == 0).alias("valid"), "problems", record.alias("record"))
