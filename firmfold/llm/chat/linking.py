"""Link tool calls to their results, sort them in dependency order and validate them.

A turn with the role ``tool_call`` contains one JSON object, or an array of them, each with ``id``,
``name``, ``arguments`` and optionally ``depends_on``, a list of ids. A turn with the role ``tool``
contains an object with the ``id`` of the corresponding call and the result's ``content``.

Values are round-tripped through Spark's variant type, which sorts keys and strips whitespace, so
equivalent JSON always serializes to the same string.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.joins.skew import join_lookup
from firmfold.llm.chat.schemas import Schema, find_violations
from firmfold.llm.corpus import TEXT, sanitize_text
from firmfold.llm.expressions import let
from firmfold.storage.scratch import materialize, scratch_scope

CALL_ROLE, RESULT_ROLE = "tool_call", "tool"

# Sorting a conversation's messages by these columns gives their final order.
POSITION_COLUMNS = ["turn", "step", "call_id", "is_result"]

_CALL_KEY = ["conv_id", "call_id"]
_CALL_SCHEMA = (
    "struct<id: string, name: string, arguments: variant, depends_on: array<string>>"
)
_RESULT_SCHEMA = "struct<id: string, content: variant>"


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Link tool calls to their results and return one row per message.

    Calls within a turn are sorted topologically, and each result is positioned directly after its
    call. No messages are dropped: any that cannot be linked or parsed keep their original position,
    with the reason recorded in ``problems``. Null text is treated as empty, a null role or turn is
    reported as a problem, and rows with a null ``conv_id`` form a single conversation.

    Args:
        turns: Rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.
        tools: Mapping from tool name to the JSON Schema for its arguments.

    Returns:
        Rows of ``conv_id``, the ``POSITION_COLUMNS``, canonical ``message`` JSON and ``problems``.
    """
    parsed = turns.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        F.lower(F.trim("role")).alias("role"),
        sanitize_text().alias(TEXT),
    ).withColumns({"calls": _parse_calls(), "result": _parse_result()})
    with scratch_scope(turns.sparkSession) as keep:
        tool_messages = materialize(
            _extract_calls(parsed, tools).unionByName(_extract_results(parsed))
        )
        linked = keep(_link_results_to_calls(tool_messages))
    return _extract_plain_messages(parsed).unionByName(linked)


def canonical_json(**members: Column) -> Column:
    """Serialize columns as a compact JSON object with sorted keys and explicit nulls."""
    fields = (members[name].alias(name) for name in sorted(members))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _collect_problems(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def _parse_calls() -> Column:
    """Parse a turn's tool calls. Return null if there are none or any lacks an id or name."""

    def to_call_array(value: Column) -> Column:
        singleton = F.array(F.try_variant_get(value, "$", _CALL_SCHEMA))
        return F.coalesce(
            F.try_variant_get(value, "$", f"array<{_CALL_SCHEMA}>"), singleton
        )

    def validate(calls: Column) -> Column:
        all_valid = F.forall(
            calls, lambda call: call["id"].isNotNull() & call["name"].isNotNull()
        )
        return F.when((F.size(calls) > 0) & all_valid, calls)

    return F.when(
        F.col("role") == CALL_ROLE,
        let(let(F.try_parse_json(TEXT), to_call_array), validate),
    )


def _parse_result() -> Column:
    result = F.try_variant_get(F.try_parse_json(TEXT), "$", _RESULT_SCHEMA)
    validated = let(result, lambda value: F.when(value["id"].isNotNull(), value))
    return F.when(F.col("role") == RESULT_ROLE, validated)


def _sort_topologically(calls: Column) -> Column:
    """Sort calls level by level using Kahn's algorithm.

    Returns a struct with the sorted calls in ``placed`` and any blocked by a cycle in ``waiting``.
    """

    def make_state(ordered: Column, pending: Column, changed: Column) -> Column:
        return F.struct(
            ordered.alias("placed"), pending.alias("waiting"), changed.alias("moved")
        )

    def process_level(state: Column, _: Column) -> Column:
        def append_ready_calls(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return F.coalesce(
                    F.arrays_overlap(call["depends_on"], pending_ids), F.lit(False)
                )

            ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
            blocked = F.filter(state["waiting"], is_blocked)
            return make_state(
                F.concat(state["placed"], ready), blocked, F.size(ready) > 0
            )

        return F.when(
            state["moved"], let(state["waiting"]["id"], append_ready_calls)
        ).otherwise(state)

    return F.aggregate(
        calls, make_state(F.slice(calls, 1, 0), calls, F.lit(True)), process_level
    )


def _extract_calls(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    def assign_steps(sort_state: Column) -> Column:
        def make_entry(call: Column, step: Column) -> Column:
            in_cycle = (step >= F.size(sort_state["placed"])).alias("in_cycle")
            return F.struct(call.alias("call"), step.alias("step"), in_cycle)

        return F.transform(
            F.concat(sort_state["placed"], sort_state["waiting"]), make_entry
        )

    # Some logs store the arguments as a JSON-encoded string, which needs a second parse.
    raw_args = F.col("call.arguments")
    decoded_args = F.try_parse_json(F.try_variant_get(raw_args, "$", "string"))
    calls = (
        turns.filter(F.col("role") == CALL_ROLE)
        .select(
            "conv_id",
            "turn",
            F.inline(let(_sort_topologically(F.col("calls")), assign_steps)),
        )
        .withColumn(
            "arguments", F.coalesce(decoded_args, raw_args, F.parse_json(F.lit("{}")))
        )
    )

    name = F.col("call.name")
    arguments = F.col("arguments")
    dependencies = F.expr(
        "sort_array(array_distinct(array_compact(coalesce(call.depends_on, array()))))"
    )
    checks = [
        F.when(name == tool, find_violations(arguments, schema))
        for tool, schema in tools.items()
    ]
    violations = F.coalesce(*checks, F.array(F.lit("unknown_tool")))
    message = canonical_json(
        role=F.lit(CALL_ROLE),
        id=F.col("call.id"),
        name=name,
        arguments=arguments,
        depends_on=dependencies,
    )
    return calls.select(
        "conv_id",
        "turn",
        "step",
        F.col("call.id").alias("call_id"),
        F.lit(False).alias("is_result"),
        message.alias("message"),
        F.concat(
            violations, _collect_problems(dependency_cycle=F.col("in_cycle"))
        ).alias("problems"),
        F.when(~F.col("in_cycle"), dependencies).alias("needs"),
    )


def _extract_results(turns: DataFrame) -> DataFrame:
    call_id = F.col("result.id")
    message = canonical_json(
        role=F.lit(RESULT_ROLE), id=call_id, content=F.col("result.content")
    )
    return turns.filter(
        (F.col("role") == RESULT_ROLE) & F.col("result").isNotNull()
    ).select(
        "conv_id",
        "turn",
        F.lit(-1).alias("step"),
        call_id.alias("call_id"),
        F.lit(True).alias("is_result"),
        message.alias("message"),
        F.array().cast("array<string>").alias("problems"),
        F.lit(None).cast("array<string>").alias("needs"),
    )


def _extract_plain_messages(turns: DataFrame) -> DataFrame:
    role = F.col("role")
    problems = _collect_problems(
        missing_role=role.isNull(),
        missing_turn=F.col("turn").isNull(),
        malformed_call=role == CALL_ROLE,
        malformed_result=role == RESULT_ROLE,
    )
    return turns.filter("calls IS NULL AND result IS NULL").select(
        "conv_id",
        "turn",
        F.lit(-1).alias("step"),
        F.lit("").alias("call_id"),
        F.lit(False).alias("is_result"),
        canonical_json(role=role, content=F.col(TEXT)).alias("message"),
        problems.alias("problems"),
    )


def _hash_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return join_lookup(
        df, lookup_df.hint("shuffle_hash"), _CALL_KEY, "left", nulls_match=True
    )


def _summarize_calls(tool_messages: DataFrame) -> DataFrame:
    """Return each id's first call position (``called``), result status and conflict flags."""

    def has_conflicts(condition: Column) -> Column:
        message_hash = F.when(condition, F.xxhash64("turn", "step", "message"))
        return F.min(message_hash) < F.max(message_hash)

    is_result = F.col("is_result")
    return tool_messages.groupBy(*_CALL_KEY).agg(
        F.min(F.when(~is_result, F.struct("turn", "step", "call_id"))).alias("called"),
        F.max(is_result).alias("is_answered"),
        has_conflicts(~is_result).alias("calls_differ"),
        has_conflicts(is_result).alias("results_differ"),
    )


def _find_unmet_dependencies(
    tool_messages: DataFrame, call_summary: DataFrame
) -> DataFrame:
    """Return calls with a dependency that is missing or occurs later in the conversation."""
    dependencies = tool_messages.select(
        "conv_id",
        F.struct("turn", "step", "call_id").alias("needy"),
        F.explode("needs").alias("needed"),
    ).withColumnRenamed("needed", "call_id")
    unmet = _hash_join(dependencies, call_summary).filter(
        "called IS NULL OR called > needy"
    )
    return unmet.select(
        "conv_id", "needy.call_id", F.lit(True).alias("is_unmet")
    ).distinct()


def _link_results_to_calls(tool_messages: DataFrame) -> DataFrame:
    call_summary = materialize(_summarize_calls(tool_messages))
    linked = _hash_join(
        _hash_join(tool_messages, call_summary),
        materialize(_find_unmet_dependencies(tool_messages, call_summary)),
    )
    is_result = F.col("is_result")
    is_call = ~F.col("is_result")
    is_matched_result = is_result & F.col("called").isNotNull()
    problems = _collect_problems(
        missing_turn=F.col("turn").isNull(),
        unanswered_call=is_call & ~F.col("is_answered"),
        reused_call_id=is_call & F.col("calls_differ"),
        unmet_dependency=is_call & F.col("is_unmet"),
        orphan_result=is_result & ~is_matched_result,
        conflicting_results=is_result & F.col("results_differ"),
    )
    return linked.select(
        "conv_id",
        *(
            F.when(is_matched_result, F.col("called")[c]).otherwise(F.col(c)).alias(c)
            for c in POSITION_COLUMNS[:2]
        ),
        *POSITION_COLUMNS[2:],
        "message",
        F.concat("problems", problems).alias("problems"),
    )
