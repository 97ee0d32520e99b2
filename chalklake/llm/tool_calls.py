"""Chat formatting for conversations with tool use: link calls and results, order, validate and serialise them.

Messages are rows of `conv_id`, `turn`, `role` and `text`. An assistant message may contain any number of

    <tool_call>{"id": "a", "name": "search", "arguments": {...}, "depends_on": ["b"]}</tool_call>

where the arguments may also be a JSON-encoded string. A message with the role `tool` is a tool result:

    {"tool_call_id": "a", "content": ...}

Tools are rows of a `name` and the JSON schema of its `parameters`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    floor,
    isnull,
    lit,
    parse_json,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from chalklake.execution import prevent_inlining, materialize
from chalklake.llm.expressions import array_sum, let
from chalklake.llm.grouping import broadcast_if_small, with_group_aggregates
from chalklake.llm.json_schema import violations
from chalklake.operators.joins import join_null_safe

_TOOL_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"

# `variant` is a hash of role and text that identifies and orders messages within the same turn.
_MESSAGE_KEY = ["conv_id", "turn", "variant"]


def format_conversations(
    messages: DataFrame, tools: DataFrame, part_turns: int = 1000
) -> DataFrame:
    """Return one record per conversation: `conv_id`, `part`, `json`, `n_messages`, `n_calls`, `issues` and `valid`.

    Each message's calls are sorted topologically by dependency, and their results follow the message in
    the same order, regardless of arrival order. The JSON is compact, with sorted keys at every level.

    Invalid data is flagged, not dropped; `issues` lists `malformed_call`, `unknown_tool`, `bad_arguments`,
    `duplicate_id`, `missing_result`, `orphan_result`, `repeated_result`, `unknown_dependency`,
    `unmet_dependency` (a cycle, or a call in a later message) and `incomplete_message` (a null id, turn or
    role). Null text is treated as empty, rows are deduplicated, and other columns are ignored.

    To keep each record small enough for one task, conversations are split into parts of `part_turns` turns.
    Messages with a null turn get a null part. A part that still has more than `part_turns` messages is
    sharded across several records flagged `crowded`.
    """
    keyed_messages = messages.select(
        "conv_id",
        "turn",
        xxhash64("role", isnull("role"), "text").alias("variant"),
        "role",
        "text",
    ).fillna("", ["text"])
    role = col("role")
    uses_tools = role.eqNullSafe("tool") | role.eqNullSafe("assistant") & col(
        "text"
    ).contains("<tool_call>")

    parsed = materialize(_parse_messages(keyed_messages.filter(uses_tools)))
    linked = join_null_safe(
        parsed, _validate_messages(parsed, tools), _MESSAGE_KEY, "left"
    )
    linked = linked.withColumns(
        {"place": coalesce("moved_to", _position_struct()), "n_calls": size("calls")}
    )
    linked = linked.select("conv_id", "role", "place", "json", "n_calls", "issues")
    plain_messages = keyed_messages.filter(~uses_tools).select(
        "conv_id",
        "role",
        _position_struct().alias("place"),
        _to_canonical_json(content=col("text"), role=role).alias("json"),
    )
    return _build_records(
        linked.unionByName(plain_messages, allowMissingColumns=True), part_turns
    )


def _to_canonical_json(**fields: Column) -> Column:
    """Serialise `fields` as JSON with sorted keys. Variants already sort their keys, so the result is canonical."""
    return to_json(_sorted_struct(**fields))


def _sorted_struct(**fields: Column) -> Column:
    return struct(*(fields[name].alias(name) for name in sorted(fields)))


def _position_struct(step: Column | int = 0) -> Column:
    """Build the sort key within a conversation. A message is step 0, and its calls are numbered from 1."""
    return struct("turn", "variant", lit(step).alias("step"))


def _parse_call(source: Column) -> Column:
    def extract_fields(call: Column) -> Column:
        call_id, name = (
            try_variant_get(call, f"$.{field}", "string") for field in ("id", "name")
        )
        arguments = try_parse_json(
            coalesce(try_variant_get(call, "$.arguments", "string"), lit("{}"))
        )
        dependencies = array_compact(
            coalesce(try_variant_get(call, "$.depends_on", "array<string>"), array())
        )
        return _sorted_struct(
            id=call_id,
            name=name,
            arguments=to_json(arguments),
            depends_on=sort_array(array_distinct(dependencies)),
            malformed=when(
                call_id.isNull() | name.isNull() | arguments.isNull(), source
            ),
        )

    return let(try_parse_json(source), extract_fields)


def _sort_topologically(calls: Column) -> Column:
    """Sort calls level by level with Kahn's algorithm. Calls that are in a cycle, or depend on one, come last."""

    def process_level(state: Column, _: Column) -> Column:
        def emit_ready_calls(waiting_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return arrays_overlap(call.depends_on, waiting_ids)

            done = concat(
                state.done, F.filter(state.waiting, lambda call: ~is_blocked(call))
            )
            return struct(
                done.alias("done"), F.filter(state.waiting, is_blocked).alias("waiting")
            )

        return when(size(state.waiting) == 0, state).otherwise(
            let(array_compact(state.waiting.id), emit_ready_calls)
        )

    def sort_calls(call_array: Column) -> Column:
        initial_state = struct(
            F.slice(call_array, 1, 0).alias("done"), call_array.alias("waiting")
        )
        return aggregate(
            call_array,
            initial_state,
            process_level,
            lambda state: concat(state.done, state.waiting),
        )

    return let(calls, sort_calls)


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse tool-use messages into sorted `calls`, `answers` (the call id of a result) and serialised `json`."""
    is_result = col("role") == "tool"
    result = col("result")
    raw_calls = regexp_extract_all(
        when(is_result, "").otherwise(col("text")), lit(_TOOL_CALL_PATTERN)
    )

    def format_call(call: Column) -> Column:
        return _sorted_struct(
            id=call.id,
            name=call["name"],
            arguments=parse_json(call.arguments),
            depends_on=when(size(call.depends_on) > 0, call.depends_on),
            malformed=call.malformed,
        )

    result_content = coalesce(
        try_variant_get(result, "$.content", "variant"), col("text").cast("variant")
    )
    result_json = _to_canonical_json(
        role=col("role"), content=result_content, tool_call_id=col("answers")
    )
    assistant_text = btrim(regexp_replace("text", _TOOL_CALL_PATTERN, ""), lit(" \n"))
    assistant_json = _to_canonical_json(
        role=col("role"),
        content=assistant_text,
        tool_calls=transform("calls", format_call),
    )
    return (
        messages.withColumn(
            "calls",
            prevent_inlining(_sort_topologically(transform(raw_calls, _parse_call))),
        )
        .withColumn("result", when(is_result, try_parse_json("text")))
        .withColumn("answers", try_variant_get(result, "$.tool_call_id", "string"))
        .select(
            *_MESSAGE_KEY,
            "role",
            "calls",
            "answers",
            when(is_result, result_json).otherwise(assistant_json).alias("json"),
        )
    )


def _validate_messages(parsed: DataFrame, tools: DataFrame) -> DataFrame:
    """Return each message's `issues` and, for a tool result, the position of its matching call (`moved_to`)."""
    calls = parsed.select(*_MESSAGE_KEY, posexplode("calls").alias("index", "call"))
    findings = _link_calls_and_results(calls, parsed.filter(col("role") == "tool"))
    findings = findings.unionByName(
        _validate_calls(calls, tools), allowMissingColumns=True
    )
    by_message = findings.filter(
        col("issue").isNotNull() | col("moved_to").isNotNull()
    ).groupBy(*_MESSAGE_KEY)
    return materialize(
        by_message.agg(
            collect_set("issue").alias("issues"), F.min("moved_to").alias("moved_to")
        )
    )


def _link_calls_and_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Hash-join every reference to a call id to the first call and the first result with that id."""
    kind, position, first_call, first_result = map(
        col, ("kind", "place", "first_call", "first_result")
    )

    def select_references(
        df: DataFrame, ref_kind: str, call_id: Column, step: Column | int
    ) -> DataFrame:
        return df.select(
            *_MESSAGE_KEY,
            lit(ref_kind).alias("kind"),
            call_id.alias("id"),
            _position_struct(step).alias("place"),
        )

    def first_position(ref_kind: str) -> Column:
        return F.min(when((kind == ref_kind) & col("id").isNotNull(), position)).alias(
            f"first_{ref_kind}"
        )

    step = col("index") + 1
    references = (
        select_references(calls, "call", col("call.id"), step)
        .union(select_references(calls, "dependency", explode("call.depends_on"), step))
        .union(select_references(results, "result", col("answers"), 0))
        .withColumn("key", struct("conv_id", "id"))
    )
    issue = (
        when((kind == "call") & (position != first_call), "duplicate_id")
        .when(
            (kind == "call") & first_call.isNotNull() & first_result.isNull(),
            "missing_result",
        )
        .when((kind == "dependency") & first_call.isNull(), "unknown_dependency")
        .when((kind == "dependency") & (first_call >= position), "unmet_dependency")
        .when((kind == "result") & first_call.isNull(), "orphan_result")
        .when((kind == "result") & (position != first_result), "repeated_result")
    )
    joined = with_group_aggregates(
        references,
        "key",
        "place",
        first_position("call"),
        first_position("result"),
        join_hint="shuffle_hash",
    )
    return joined.select(
        *_MESSAGE_KEY,
        _format_issue(issue, col("id")).alias("issue"),
        when((kind == "result") & issue.isNull(), first_call).alias("moved_to"),
    )


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Flag malformed calls, unknown tools and arguments that violate the tool's schema.

    Duplicate tools use the lexicographically smallest schema. An unparseable schema accepts any arguments.
    """
    schemas = tools.groupBy(col("name").alias("tool")).agg(
        F.min("parameters").alias("parameters")
    )
    call = col("call")
    schema_errors = violations(parse_json(call.arguments), try_parse_json("parameters"))
    issues = (
        when(
            call.malformed.isNotNull(),
            array(_format_issue(lit("malformed_call"), call.id)),
        )
        .when(col("tool").isNull(), array(_format_issue(lit("unknown_tool"), call.id)))
        .otherwise(
            transform(
                schema_errors,
                lambda error: concat_ws(" ", lit("bad_arguments"), call.id, error),
            )
        )
    )
    with_schemas = calls.join(materialize(schemas), call["name"] == col("tool"), "left")
    return with_schemas.select(*_MESSAGE_KEY, explode(issues).alias("issue"))


def _format_issue(issue: Column, call_id: Column) -> Column:
    return concat(issue, coalesce(concat(lit(" "), call_id), lit("")))


def _build_records(messages: DataFrame, part_turns: int) -> DataFrame:
    part_key = ["conv_id", "part"]
    with_part = messages.withColumn("part", floor(col("place.turn") / part_turns))
    shard_counts = with_part.groupBy(*part_key).agg(
        ceil(count_distinct("place") / part_turns).alias("shares")
    )
    oversized_parts = broadcast_if_small(
        materialize(shard_counts.filter(col("shares") > 1))
    )

    is_incomplete = (
        col("conv_id").isNull() | col("part").isNull() | col("role").isNull()
    )
    flags = array(
        when(is_incomplete, "incomplete_message"), when(col("shares") > 1, "crowded")
    )
    issues = array_compact(concat(coalesce("issues", array()), flags))
    entry = struct(
        "place", "json", zeroifnull("n_calls").alias("n_calls"), issues.alias("issues")
    )
    entries = col("entries")
    return (
        join_null_safe(with_part, oversized_parts, part_key, "left")
        .groupBy(
            *part_key,
            pmod(xxhash64("place.turn", "place.variant"), "shares").alias("share"),
        )
        .agg(sort_array(collect_set(entry)).alias("entries"))
        .select(
            *part_key,
            concat(
                lit('{"messages":['), array_join(entries.json, ","), lit("]}")
            ).alias("json"),
            size(entries).alias("n_messages"),
            array_sum(entries.n_calls).alias("n_calls"),
            sort_array(array_distinct(flatten(entries.issues))).alias("issues"),
        )
        .withColumn("valid", size("issues") == 0)
    )
