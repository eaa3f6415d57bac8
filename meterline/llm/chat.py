"""Format chats with tool calls as canonical JSON, using only DataFrame operations.

Messages require the columns ``conv_id``, ``turn``, ``role`` and ``text``. Optional columns are
``tool_calls``, an array of (``id``, ``name``, ``arguments`` as JSON, ``depends_on`` ids), and
``tool_call_id``, which marks a message as the result of that call. Other columns are ignored.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.frames import bind, join_salted, aggregate_salted, with_salt
from meterline.llm.json_schema import schema_errors

TURNS_PER_PART = 512

_TOOL_CALLS_SCHEMA = (
    "array<struct<id:string, name:string, arguments:string, depends_on:array<string>>>"
)


def dependency_order(calls: Column) -> Column:
    """Return a message's call indices, topologically sorted by dependencies within the message.

    Calls are ordered level by level, as in Kahn's algorithm, then by index within a level. Calls
    that are part of a cycle or depend on one are omitted.
    """

    def topological_sort(dependencies: Column) -> Column:
        indices = F.transform(dependencies, lambda _, idx: idx)

        def append_next_level(acc: Column, _: Column) -> Column:
            def is_ready(idx: Column) -> Column:
                return F.forall(
                    dependencies[idx], lambda dep: F.array_contains(acc, dep)
                )

            return F.concat(acc, F.filter(F.array_except(indices, acc), is_ready))

        return F.aggregate(indices, F.array().cast("array<int>"), append_next_level)

    def get_dependency_indices(call: Column) -> Column:
        indices = F.transform(
            _get_dependencies(call),
            lambda dep_id: F.array_position(calls["id"], dep_id) - 1,
        )
        return F.filter(indices, lambda idx: idx >= 0).cast("array<int>")

    return bind(F.transform(calls, get_dependency_indices), topological_sort)


def _get_dependencies(call: Column) -> Column:
    return F.array_distinct(F.array_compact(F.coalesce(call["depends_on"], F.array())))


def _to_canonical_json(**fields: Column) -> Column:
    """Serialize to JSON with sorted keys, omitting null fields. Variant keys are already sorted."""
    sorted_fields = (value.alias(name) for name, value in sorted(fields.items()))
    return F.to_json(F.struct(*sorted_fields), {"ignoreNullFields": "true"})


def _collect_errors(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def format_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per message and call: ``conv_id``, ``turn``, ``step``, ``json``, ``problems``.

    Sorting by turn, step and JSON gives a topological order: a message, then its calls in
    ``dependency_order``, each followed by its results regardless of where they were logged.
    ``tools`` maps tool names to the JSON schemas of their arguments. Invalid rows are kept and
    flagged in ``problems``:

    - ``unknown_tool``, ``malformed_arguments`` (kept as a raw string), or a schema error;
    - ``unanswered_call`` (including calls with a null id) and ``orphan_result`` (left in place);
    - ``repeated_call_id`` (results attach to the first call) and ``repeated_result``;
    - ``unmet_dependency`` (missing or later-turn call) and ``cyclic_dependency`` (sorted last).

    Null fields are omitted from the JSON. Rows with a null ``conv_id`` are never linked, and null
    turns sort first. Duplicate rows are preserved. Plain messages are not shuffled, and calls use a
    salted join on conversation and call id, so long chats and reused ids do not become hot keys.
    """
    optional = {"tool_calls": _TOOL_CALLS_SCHEMA, "tool_call_id": "string"}
    missing = {
        k: F.lit(None).cast(dtype)
        for k, dtype in optional.items()
        if k not in messages.columns
    }
    messages = messages.withColumns(missing).select(
        "conv_id", "turn", "role", "text", *optional
    )
    message_json = _to_canonical_json(
        role=F.col("role"), content=F.col("text"), tool_call_id=F.col("tool_call_id")
    )
    plain_messages = messages.filter("tool_call_id IS NULL").select(
        "conv_id",
        "turn",
        F.lit(0).alias("step"),
        message_json.alias("json"),
        F.array().cast("array<string>").alias("problems"),
    )
    results = messages.filter("tool_call_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.lit(0).alias("step"),
        F.col("tool_call_id").alias("id"),
        F.lit("result").alias("kind"),
        message_json.alias("json"),
    )
    refs = _explode_tool_calls(messages, tools).unionByName(
        results, allowMissingColumns=True
    )
    return plain_messages.unionByName(_resolve_references(refs))


def _explode_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return a ``call`` row per tool call and a ``need`` row per dependency outside its message."""
    call = F.col("call")
    position = F.col("place")
    order = F.col("order")
    rank = F.array_position(order, position).cast("int")
    arguments = F.col("arguments")
    errors = F.array(F.lit("unknown_tool"))
    for name, schema in tools.items():
        errors = F.when(
            call["name"] == name, schema_errors(arguments, schema)
        ).otherwise(errors)
    payload = F.struct(
        F.coalesce(arguments, call["arguments"].cast("variant")).alias("arguments"),
        F.when(
            F.size(_get_dependencies(call)) > 0, F.sort_array(_get_dependencies(call))
        ).alias("depends_on"),
        call["id"].alias("id"),
        call["name"].alias("name"),
    )
    call_row = F.struct(
        call["id"].alias("id"),
        F.lit("call").alias("kind"),
        _to_canonical_json(role=F.col("role"), tool_call=payload).alias("json"),
        F.concat(
            _collect_errors(
                cyclic_dependency=rank == 0, malformed_arguments=arguments.isNull()
            ),
            errors,
        ).alias("problems"),
    )
    dep_rows = F.transform(
        F.array_except(_get_dependencies(call), F.col("tool_calls.id")),
        lambda dep_id: F.struct(
            dep_id.alias("id"),
            F.lit("need").alias("kind"),
            F.lit(None).alias("json"),
            F.lit(None).alias("problems"),
        ),
    )
    step = 2 * F.when(rank > 0, rank).otherwise(F.size(order) + position + 1) - 1
    return (
        messages.filter(F.size("tool_calls") > 0)
        .withColumn("order", dependency_order(F.col("tool_calls")))
        .select("*", F.posexplode("tool_calls").alias("place", "call"))
        .withColumn("arguments", F.try_parse_json(call["arguments"]))
        .select(
            "conv_id",
            "turn",
            step.alias("step"),
            F.inline(F.concat(F.array(call_row), dep_rows)),
        )
    )


def _resolve_references(refs: DataFrame) -> DataFrame:
    """Hash-join each call id reference to the aggregates for that id within its conversation."""
    is_call, is_result, is_dep = (
        F.col("kind") == kind for kind in ("call", "result", "need")
    )
    has_join_key = F.col("conv_id").isNotNull() & F.col("id").isNotNull()
    salted = with_salt(
        refs.withColumn("link", F.struct("conv_id", "id")), "turn", "step", "json"
    )
    id_stats = aggregate_salted(
        salted,
        ["link"],
        F.min(F.when(has_join_key & is_call, F.struct("turn", "step"))).alias("origin"),
        F.count_if(has_join_key & is_call).alias("calls"),
        F.count_if(has_join_key & is_result).alias("results"),
    )
    n_calls = F.col("calls")
    n_results = F.col("results")
    first_call = F.col("origin")
    is_matched_result = is_result & (n_calls > 0)
    problems = _collect_errors(
        unanswered_call=is_call & (n_results == 0),
        repeated_call_id=is_call & (n_calls > 1),
        orphan_result=is_result & (n_calls == 0),
        repeated_result=is_result & (n_results > 1),
        unmet_dependency=is_dep
        & ((n_calls == 0) | (first_call["turn"] >= F.col("turn"))),
    )
    resolved = join_salted(salted, id_stats.hint("shuffle_hash"), ["link"]).select(
        "conv_id",
        F.when(is_matched_result, first_call["turn"])
        .otherwise(F.col("turn"))
        .alias("turn"),
        F.when(is_matched_result, first_call["step"] + 1)
        .otherwise(F.col("step"))
        .alias("step"),
        "json",
        F.concat(F.coalesce("problems", F.array()), problems).alias("problems"),
    )
    step_key = F.struct("conv_id", "turn", "step").alias("slot")
    unmet_deps = resolved.filter("json IS NULL AND size(problems) > 0")
    unmet_deps = unmet_deps.select(
        step_key, F.col("problems").alias("unmet")
    ).distinct()
    return (
        resolved.filter("json IS NOT NULL")
        .select("*", step_key)
        .join(unmet_deps, "slot", "left")
        .withColumn("problems", F.concat("problems", F.coalesce("unmet", F.array())))
        .drop("slot", "unmet")
    )


def build_transcripts(
    formatted: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Aggregate messages into ``conv_id``, ``part``, ``n_messages``, ``problems``, ``json``.

    Conversations are split into parts of ``turns_per_part`` turn numbers to keep row size bounded.
    Calls and their results always stay in the same part. Exact duplicates are removed. A message
    with a null ``conv_id`` or ``turn`` cannot be ordered, so it becomes its own transcript.
    """
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    orphan_key = F.when(
        F.col("conv_id").isNull() | F.col("turn").isNull(), F.xxhash64("turn", "json")
    )
    entries = F.sort_array(F.collect_set(F.struct("turn", "step", "json", "problems")))
    grouped = formatted.groupBy("conv_id", part, orphan_key).agg(
        entries.alias("entries")
    )
    messages_json = F.array_join("entries.json", ",")
    return grouped.select(
        "conv_id",
        "part",
        F.size("entries").alias("n_messages"),
        F.flatten("entries.problems").alias("problems"),
        F.concat(F.lit('{"messages":['), messages_json, F.lit("]}")).alias("json"),
    )
