"""Convert chat logs with tool calls into ordered, validated steps of canonical JSON.

Uses only DataFrame operations. Conversations are never collected into a single row, and long ones
are split across tasks: calls are joined to results by id, and steps are numbered over range
partitions. Plain messages, which make up most of a log, are shuffled once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.llm.graph import materialize_ids
from tastegrid.llm.json_schema import schema_violations
from tastegrid.scaling.joins import lookup_join
from tastegrid.scaling.limits import CELL_ROWS, limit
from tastegrid.scaling.ordering import add_running_total
from tastegrid.scaling.scratch import materialize

MESSAGE_SCHEMA = (
    "conv_id BIGINT, turn BIGINT, role STRING, text STRING, tool_call_id STRING, "
    "tool_calls ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING>>"
)
TOOL_SCHEMA = "name STRING, parameters STRING"

# In a call's arguments, {{id}} references the result of the call with that id.
_PLACEHOLDER_PATTERN = r"\{\{([\w.:-]+)\}\}"

_CALL_KEY = ["conv_id", "call_id"]
_STEP_ORDER = ["anchor", "delay", "position"]


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per step: `conv_id, step, turn, kind, call_id, problems, json`.

    A step is a `message`, a `call` joined to its result, or an unmatched `result`. Steps are
    numbered from 1 in turn order, except that a call follows all calls it depends on.
    `json` is compact, has sorted keys at every level and omits null fields. Arguments and
    results that are not valid JSON are kept as strings.

    Invalid rows are kept, with their validation errors in `problems`. If several calls or results
    share an id, the earliest is linked and the rest are flagged as `duplicate call` or
    `duplicate result`, including exact duplicate rows. A null call id never matches. Null turns
    sort last, ties are broken by content, and rows with a null `conv_id` form one conversation.
    Other columns are ignored.

    Args:
        messages: Rows matching `MESSAGE_SCHEMA`. A result has the role `tool` and references its
            call in `tool_call_id`. The input is scanned three times, so it should be materialized.
        tools: Rows matching `TOOL_SCHEMA`, with a JSON Schema in `parameters`. If a tool is defined
            more than once, the maximum `parameters` value is used.
    """
    events = _explode_events(messages)
    flagged = materialize(
        _flag_first_occurrences(
            _assign_unique_positions(events.filter("kind != 'message'"))
        )
    )
    calls = flagged.filter("kind = 'call'")
    results = flagged.filter("kind = 'result'")
    first_results = results.filter("is_first").selectExpr(
        *_CALL_KEY, "text AS result", "true AS answered"
    )
    # The join key is unique on both sides, so this join cannot be skewed.
    linked_calls = calls.filter("is_first").join(
        first_results.hint("shuffle_hash"), _CALL_KEY, "left"
    )
    linked_calls = linked_calls.join(
        _resolve_dependency_order(calls.filter("is_first")), _CALL_KEY, "left"
    )
    linked_calls = linked_calls.unionByName(
        calls.filter("NOT is_first"), allowMissingColumns=True
    )

    unmatched_results = results.filter("NOT (is_first AND called)")
    steps = (
        _build_call_steps(linked_calls, tools)
        .unionByName(_build_unmatched_result_steps(unmatched_results))
        .unionByName(_build_message_steps(events.filter("kind = 'message'")))
    )
    return _with_step_numbers(steps, _find_long_conversations(events)).selectExpr(
        "conv_id.id AS conv_id", "step", "turn", "kind", "call_id", "problems", "json"
    )


def _explode_events(messages: DataFrame) -> DataFrame:
    """Return one row per text, call and result. Only duplicate rows share a `position`."""
    calls = "coalesce(tool_calls, array())"
    is_result = "role <=> 'tool'"
    # Slot 0 is the message itself. It is skipped if the message contains only tool calls.
    slots = f"sequence(int(size({calls}) > 0 AND text IS NULL AND NOT {is_result}), size({calls}))"
    events = messages.select(
        "conv_id", "turn", "role", "text", "tool_call_id", "tool_calls"
    )
    events = events.selectExpr("*", "xxhash64(*) AS content")
    events = events.selectExpr("*", f"explode({slots}) AS slot")
    call = "get(tool_calls, slot - 1)"
    return events.selectExpr(
        # Wrap the id in a struct to make joins on it null-safe.
        "struct(conv_id AS id) AS conv_id",
        "turn",
        "role",
        f"CASE WHEN slot > 0 THEN 'call' WHEN {is_result} THEN 'result' ELSE 'message' END AS kind",
        f"CASE WHEN slot > 0 THEN {call}.id WHEN {is_result} THEN tool_call_id END AS call_id",
        f"{call}.name AS name",
        f"if(slot > 0, {call}.arguments, text) AS text",
        f"""struct(turn IS NULL AS undated, turn, {is_result} AS is_result, content, slot,
            0L AS copy) AS position""",
    )


def _assign_unique_positions(events: DataFrame) -> DataFrame:
    """Add a unique tiebreaker to `position`, materialized because it is nondeterministic."""
    position = F.col("position").withField("copy", F.monotonically_increasing_id())
    return materialize(events.withColumn("position", position))


def _flag_first_occurrences(events: DataFrame) -> DataFrame:
    """Add `is_first` (earliest call or result for its id) and `called` (a call has that id)."""
    first_positions = (
        events.filter("call_id IS NOT NULL")
        .groupBy(*_CALL_KEY)
        .agg(
            F.expr("min(position) FILTER (WHERE kind = 'call') AS first_call"),
            F.expr("min(position) FILTER (WHERE kind = 'result') AS first_result"),
            F.expr(
                "count_if(kind = 'call') != 1 OR count_if(kind = 'result') > 1 AS is_irregular"
            ),
        )
    )
    # Omit ids with one call and at most one result, so the lookup table is tiny for a clean log.
    joined = lookup_join(
        events, materialize(first_positions.filter("is_irregular")), _CALL_KEY
    )
    is_regular = "call_id IS NOT NULL AND is_irregular IS NULL"
    return joined.selectExpr(
        *events.columns,
        f"{is_regular} OR position <=> first_call OR position <=> first_result AS is_first",
        f"{is_regular} OR first_call IS NOT NULL AS called",
    )


def _find_long_conversations(events: DataFrame) -> DataFrame:
    """Return the `conv_id` of each conversation too large to number in a single task."""
    event_counts = events.groupBy("conv_id").count()
    long_conversations = event_counts.filter(
        F.col("count") > limit(events.sparkSession, CELL_ROWS)
    )
    return materialize_ids(long_conversations.select("conv_id"))


def _with_step_numbers(steps: DataFrame, long_conv_ids: DataFrame) -> DataFrame:
    """Add `step`. Only conversations in `long_conv_ids` incur the cost of range partitioning."""
    step = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy(*_STEP_ORDER))
        .cast("long")
    )
    if long_conv_ids.isEmpty():
        return steps.withColumn("step", step)
    # Range partitioning cannot split rows with equal sort keys, so add a unique tiebreaker.
    steps = materialize(steps.withColumn("copy", F.monotonically_increasing_id()))
    short_convs, long_convs = (
        steps.join(long_conv_ids, "conv_id", how) for how in ("left_anti", "left_semi")
    )
    numbered_long_convs = add_running_total(
        long_convs, ["conv_id"], [*_STEP_ORDER, "copy"], "1", "step"
    )
    return short_convs.withColumn("step", step).unionByName(numbered_long_convs)


def _resolve_dependency_order(calls: DataFrame) -> DataFrame:
    """Return the sort key and dependency error flags of each call that depends on others.

    A call is placed `delay` steps after the position `anchor`. Starting from log order, only calls
    that precede a dependency are moved later, so the number of iterations is set by the longest
    chain of moves. A move that propagates back to its origin indicates a cycle and is rejected.
    """
    dependency_sql = f"explode(array_distinct(regexp_extract_all(text, r'{_PLACEHOLDER_PATTERN}'))) AS used"
    dependencies = materialize(calls.selectExpr(*_CALL_KEY, dependency_sql))
    initial_placement = (
        "struct(position AS anchor, 0 AS delay, array(call_id) AS chain) AS place"
    )
    placements = updates = calls.selectExpr(*_CALL_KEY, initial_placement)
    max_placement = F.max("place").alias("place")

    def join_dependency_placements(
        df: DataFrame, lookup: DataFrame, how: str
    ) -> DataFrame:
        return lookup_join(
            df, lookup.toDF("conv_id", "used", "behind"), ["conv_id", "used"], how
        )

    while True:
        active_edges = join_dependency_placements(dependencies, updates, "inner")
        propagated = active_edges.filter(
            "NOT array_contains(behind.chain, call_id)"
        ).selectExpr(
            *_CALL_KEY,
            """struct(behind.anchor AS anchor, behind.delay + 1 AS delay,
                array_append(behind.chain, call_id) AS chain) AS place""",
        )
        candidates = (
            propagated.groupBy(*_CALL_KEY)
            .agg(max_placement)
            .join(placements.toDF(*_CALL_KEY, "old"), _CALL_KEY)
        )
        updates = materialize(
            candidates.filter(_is_after_sql("place", "old")).drop("old")
        )
        if updates.isEmpty():
            break
        placements = materialize(
            placements.union(updates).groupBy(*_CALL_KEY).agg(max_placement)
        )

    resolved = lookup_join(
        join_dependency_placements(dependencies, placements, "left"),
        placements,
        _CALL_KEY,
    )
    return resolved.groupBy(*_CALL_KEY).agg(
        F.expr("first(place.anchor) AS anchor"),
        F.expr("first(place.delay) AS delay"),
        F.expr("bool_or(behind IS NULL) AS uses_unknown"),
        F.expr(
            f"bool_or(behind IS NOT NULL AND NOT {_is_after_sql('place', 'behind')}) AS in_cycle"
        ),
    )


def _is_after_sql(left: str, right: str) -> str:
    return f"({left}.anchor, {left}.delay) > ({right}.anchor, {right}.delay)"


def _build_call_steps(linked_calls: DataFrame, tools: DataFrame) -> DataFrame:
    schemas = tools.groupBy("name").agg(
        F.expr("coalesce(max(parameters), '{}') AS parameters")
    )
    calls = lookup_join(linked_calls, materialize(schemas), "name").selectExpr(
        "*", "try_parse_json(text) AS arguments", "try_parse_json(parameters) AS schema"
    )
    call_errors = F.expr("""array_compact(array(
        CASE WHEN call_id IS NULL THEN 'no call id' WHEN NOT is_first THEN 'duplicate call'
            WHEN answered IS NULL THEN 'no result' END,
        CASE WHEN uses_unknown THEN 'unknown dependency' END,
        CASE WHEN in_cycle THEN 'cyclic dependency' END,
        CASE WHEN parameters IS NULL THEN 'unknown tool' WHEN schema IS NULL THEN 'bad schema' END,
        CASE WHEN arguments IS NULL THEN 'malformed arguments' END
    ))""")
    schema_errors = F.when(
        F.isnotnull("arguments"), schema_violations(F.col("arguments"), F.col("schema"))
    )
    return _select_step_columns(
        calls.withColumn(
            "problems", F.concat(call_errors, F.coalesce(schema_errors, F.array()))
        ),
        f"{_canonical_json_sql('text')} AS arguments, call_id AS id, name, {_canonical_json_sql('result')} result, role",
        anchor="coalesce(anchor, position)",
        delay="coalesce(delay, 0)",
    )


def _build_unmatched_result_steps(results: DataFrame) -> DataFrame:
    problems = "array(if(called, 'duplicate result', 'no call')) AS problems"
    fields = f"call_id AS id, {_canonical_json_sql('text')} AS result, role"
    return _select_step_columns(results.selectExpr("*", problems), fields)


def _build_message_steps(messages: DataFrame) -> DataFrame:
    no_problems = "CAST(array() AS ARRAY<STRING>) AS problems"
    return _select_step_columns(
        messages.selectExpr("*", no_problems), "text AS content, role"
    )


def _select_step_columns(
    df: DataFrame, fields: str, anchor: str = "position", delay: str = "0"
) -> DataFrame:
    return df.selectExpr(
        *_CALL_KEY,
        "turn",
        "kind",
        # An unmoved step's position equals its anchor, so null it to avoid shuffling it twice.
        f"if({delay} > 0, position, NULL) AS position",
        f"{anchor} AS anchor",
        f"{delay} AS delay",
        "problems",
        f"to_json(struct({fields}), map('ignoreNullFields', 'true')) AS json",
    )


def _canonical_json_sql(column: str) -> str:
    """Return SQL that converts a column to VARIANT, whose sorted keys make its JSON canonical."""
    return f"coalesce(try_parse_json({column}), CAST({column} AS VARIANT))"
