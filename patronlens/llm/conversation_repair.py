"""Validate chat transcripts and repair them into an optional system turn followed by complete exchanges.

Spark orders the turns, detects violations and applies the edits. The search in :mod:`~patronlens.llm.turn_search`
operates on a signature of one character per turn and never reads the text. Conversations longer than ``part_turns``
turns are split into chunks, which are searched in parallel for every pair of entry and exit states. Chaining the
chunk routes gives the same result as a single search.
"""

import functools

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    create_map,
    expr,
    flatten,
    isnull,
    lag,
    left,
    lit,
    monotonically_increasing_id,
    named_struct,
    posexplode,
    regexp_extract_all,
    right,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
)

from patronlens.llm import turn_search
from patronlens.llm.turn_search import (
    CLOSE,
    DOOMED,
    EDIT_COSTS,
    END,
    START,
    TRUNCATION_COST,
    Route,
)
from patronlens.operators.joins import join_aggregate
from patronlens.operators.ranking import add_row_numbers
from patronlens.workspace import (
    materialize,
    materialize_with_metric,
    repartition_by_keys,
)

# Maximum number of turns from one conversation that a task sorts and searches at a time.
TURNS_PER_CHUNK = 1024

_TURN_COLUMNS = ["conv", "turn", "role", "text"]
_TURN_SORT_COLUMNS = _TURN_COLUMNS[1:]
_ROUTE_SCHEMA = "entry int, exit int, cost bigint"


def _classify_violation(is_duplicate: Column) -> Column:
    """Return the first violation that applies to a turn, or null if there is none."""
    content = btrim("text", lit(" \t\n\v\f\r"))
    is_complete = right(content, lit(1)).isin(*".!?")
    return (
        when(content == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~is_complete, "truncated")
    )


def _encode_turn_symbol() -> Column:
    """Encode a turn as its signature character, appending ``CLOSE`` after the last turn."""
    initial = left("role", lit(1))
    role = when(initial.isin(*"sua"), initial).otherwise("x")
    symbol = (
        when(isnull("fault"), role)
        .when(col("fault") == "truncated", upper(role))
        .otherwise(DOOMED)
    )
    return concat(symbol, when(col("place") == col("n_turns") - 1, CLOSE).otherwise(""))


def _split_edits_by_turn(signature: str, route: Route) -> list[str]:
    """Return one edit string per turn, with each edit followed by the initial of the expected role.

    Edits at the end of the conversation are attached to the last turn.
    """
    expects_assistant = route.entry == turn_search.AFTER_USER
    turn_edits = []
    for symbol, step in zip(signature, route.steps, strict=True):
        if symbol != CLOSE:
            turn_edits.append("")
        for edit in step:
            turn_edits[-1] += edit + "ua"[expects_assistant]
            expects_assistant ^= edit in "IR" or (edit == "K" and symbol not in "sS")
    return turn_edits


def _plan_single_pass(turns: DataFrame) -> DataFrame:
    """Add ``place``, ``fault``, the ``previous`` role and ``edits`` for conversations known to fit in one chunk."""

    def plan_edits(signatures: pa.Array, positions: pa.Array) -> pa.Array:
        get_edits = functools.cache(
            lambda signature: _split_edits_by_turn(
                signature, turn_search.find_best_route(signature)
            )
        )
        pairs = zip(signatures.to_pylist(), positions.to_pylist(), strict=True)
        return pa.array(
            [get_edits(signature)[position] for signature, position in pairs],
            pa.string(),
        )

    turn_window = Window.partitionBy("conv").orderBy(*_TURN_SORT_COLUMNS, "copy")
    full_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    occurrence = row_number().over(
        Window.partitionBy("conv", "role", "text").orderBy("turn")
    )
    annotated = (
        turns.repartition("conv")
        .withColumn("copy", occurrence)
        .withColumn("fault", _classify_violation(col("copy") > 1))
    )
    annotated = annotated.withColumns(
        {
            "place": row_number().over(turn_window).cast("bigint") - 1,
            "n_turns": count("*").over(full_window),
            "previous": lag("role").over(turn_window),
        }
    )
    with_signature = annotated.withColumn(
        "outline", array_join(collect_list(_encode_turn_symbol()).over(full_window), "")
    )
    edits = arrow_udf(plan_edits, "string").asNondeterministic()("outline", "place")
    return with_signature.select(
        *_TURN_COLUMNS, "place", "fault", "previous", edits.alias("edits")
    )


def _collect_sorted(value: str | Column, order_by: str) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``. The group must be bounded in size."""
    return sort_array(
        collect_list(named_struct(lit("order"), order_by, lit("value"), value))
    )["value"]


def _select_route() -> Column:
    return F.filter(
        "routes",
        lambda route: (route["entry"] == col("entry")) & (route["exit"] == col("exit")),
    )[0]


def _with_best_steps(chunks: DataFrame, max_chunks: int, fan_in: int) -> DataFrame:
    """Add to each chunk the ``steps`` of the route in ``routes`` that its conversation's optimal repair uses.

    Recursively chains the routes of ``fan_in`` consecutive chunks into a parent chunk until only one chunk remains.
    """
    if max_chunks == 1:
        return chunks.withColumns({"entry": lit(START), "exit": lit(END)}).withColumn(
            "steps", _select_route().steps
        )

    def chain_chunk_routes(groups: pa.Array) -> pa.Array:
        route_groups = (
            [[Route(**route, steps=()) for route in chunk] for chunk in group.as_py()]
            for group in groups
        )
        return _routes_to_arrow(
            [list(turn_search.chain_routes(group)) for group in route_groups],
            pa.int32(),
        )

    chunks = materialize(chunks)
    costs = transform("routes", lambda route: route.dropFields("steps"))
    routes = arrow_udf(
        chain_chunk_routes, f"array<struct<{_ROUTE_SCHEMA}, steps array<int>>>"
    )(_collect_sorted(costs, "part"))
    parent_chunks = (
        chunks.groupBy("key", expr(f"part div {fan_in}"))
        .agg(routes)
        .toDF("key", "part", "routes")
    )
    boundaries = _with_best_steps(parent_chunks, -(-max_chunks // fan_in), fan_in)
    boundaries = boundaries.select("key", "part", "steps", posexplode("steps")).where(
        "pos > 0"
    )
    boundaries = boundaries.selectExpr(
        "key",
        f"part * {fan_in} + pos - 1 AS part",
        "steps[pos - 1] AS entry",
        "col AS exit",
    )
    return chunks.join(boundaries, ["key", "part"]).withColumn(
        "steps", _select_route().steps
    )


def _routes_to_arrow(routes: list[list[Route]], step_type: pa.DataType) -> pa.Array:
    fields = {
        "entry": pa.int32(),
        "exit": pa.int32(),
        "cost": pa.int64(),
        "steps": pa.list_(step_type),
    }
    return pa.array(routes, pa.list_(pa.struct(fields)))


def _plan_chunked(turns: DataFrame, max_turns: int, part_turns: int) -> DataFrame:
    """Like :func:`_plan_single_pass`, but for conversations of any length. Requires an ``n_turns`` column."""

    def search_chunks(signatures: pa.Array) -> pa.Array:
        chunk_routes = [
            [
                route._replace(steps=_split_edits_by_turn(signature, route))
                for route in turn_search.find_chunk_routes(signature)
            ]
            for signature in signatures.to_pylist()
        ]
        return _routes_to_arrow(chunk_routes, pa.string())

    # Wrapping the id in a struct makes the join key null-safe. The unique row id lets the sort spread identical rows
    # across partitions, which avoids skew.
    keyed = materialize(
        turns.withColumns({"key": struct("conv"), "row": monotonically_increasing_id()})
    )
    numbered = add_row_numbers(keyed, [*_TURN_SORT_COLUMNS, "row"], "place", by=["key"])
    metadata = numbered.select(
        "key",
        "place",
        "n_turns",
        "role",
        sha2("text", 256).alias("digest"),
        _classify_violation(lit(False)),
    )
    metadata = materialize(metadata.toDF(*metadata.columns[:-1], "fault"))
    first_positions = metadata.groupBy("key", "role", "digest").agg(
        F.min("place").alias("first")
    )
    is_duplicate = (col("place") > col("first")) & ~col("fault").eqNullSafe("blank")
    flagged = join_aggregate(metadata, first_positions, ["key", "role", "digest"])
    flagged = materialize(
        flagged.withColumn(
            "fault", when(is_duplicate, "duplicate").otherwise(col("fault"))
        )
    )

    chunks = repartition_by_keys(
        flagged.withColumn("part", expr(f"place div {part_turns}")), "key", "part"
    ).groupBy("key", "part")
    search_udf = arrow_udf(
        search_chunks, f"array<struct<{_ROUTE_SCHEMA}, steps array<string>>>"
    )
    chunks = chunks.agg(
        search_udf(
            array_join(_collect_sorted(_encode_turn_symbol(), "place"), "")
        ).alias("routes")
    )
    edits = _with_best_steps(chunks, -(-max_turns // part_turns), part_turns)
    edits = edits.select("key", "part", posexplode("steps"))
    edits = edits.selectExpr(
        "key", f"part * {part_turns} + pos AS place", "col AS edits"
    )
    return (
        numbered.join(flagged.select("key", "place", "fault"), ["key", "place"])
        .join(
            metadata.selectExpr("key", "place + 1 AS place", "role AS previous"),
            ["key", "place"],
            "left",
        )
        .join(edits, ["key", "place"])
        .select(*_TURN_COLUMNS, "place", "fault", "previous", "edits")
    )


def _explode_edits(planned: DataFrame) -> DataFrame:
    steps = planned.select("*", posexplode(regexp_extract_all("edits", lit(".."), 0)))
    edit = left("col", lit(1))
    expected_role = when(col("col").endswith("u"), "user").otherwise("assistant")
    is_input_turn = edit != "I"
    base_cost = create_map(
        *[lit(value) for pair in EDIT_COSTS.items() for value in pair]
    )[edit]
    truncation_penalty = when(
        edit.isin("K", "R") & (col("fault") == "truncated"), TRUNCATION_COST
    ).otherwise(0)
    role_transition = concat(left("previous", lit(1)), left("role", lit(1)))
    return steps.select(
        "conv",
        # A turn has at most three edits: an insertion before it, its own edit, and a trailing insertion if it is last.
        (3 * col("place") + col("pos")).alias("step"),
        edit.alias("edit"),
        (base_cost + truncation_penalty).cast("bigint").alias("cost"),
        when(is_input_turn, col("turn")).alias("turn"),
        when(edit.isin("I", "R"), expected_role).otherwise(col("role")).alias("role"),
        when(is_input_turn, col("text")).otherwise("").alias("text"),
        when(is_input_turn, col("fault")).alias("fault"),
        (
            is_input_turn
            & coalesce(~role_transition.isin("su", "ua", "au"), lit(False))
        ).alias("is_illegal"),
    )


def plan_repairs(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    part_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Return one row per ``edit`` in each conversation's minimum-cost repair, breaking ties by ASCII order.

    The edits are ``K`` (keep), ``R`` (reassign role), ``D`` (delete) and ``I`` (insert), with costs defined by
    :data:`~turn_search.EDIT_COSTS`. Each row has ``conv_id``, an ascending ``step``, the edit's ``cost``, and the
    ``turn``, ``role`` and ``text`` after the edit. ``fault`` is the input turn's first violation: ``blank``,
    ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (ends mid-sentence). Blank and duplicate
    turns are always deleted. ``is_illegal`` flags an invalid transition from the previous turn's original role to this
    turn's. Roles are compared by their first letter.

    Turns are sorted by turn number (nulls first), then by role and text, so a repeated row counts as a duplicate. Null
    roles and texts are treated as empty strings, and all rows with a null id form one conversation. Texts and
    conversations can be of any length, and empty input produces empty output. Other columns are ignored, so their
    names cannot conflict.
    """
    if part_turns < 2:
        raise ValueError("part_turns must be at least 2")
    role_and_text = [coalesce(name, lit("")) for name in (role_column, text_column)]
    turns = turns.select(
        id_column, col(turn_column).cast("bigint"), *role_and_text
    ).toDF(*_TURN_COLUMNS)
    turn_counts = turns.groupBy(col("conv").alias("long")).agg(
        count("*").alias("n_turns")
    )
    long_conversations, max_turns = materialize_with_metric(
        turn_counts.where(col("n_turns") > part_turns), F.max("n_turns")
    )
    if max_turns:
        is_long = col("conv").eqNullSafe(col("long"))
        chunked_plan = _plan_chunked(
            turns.join(long_conversations, is_long).drop("long"), max_turns, part_turns
        )
        planned = _plan_single_pass(
            turns.join(long_conversations, is_long, "left_anti")
        ).union(chunked_plan)
    else:
        planned = _plan_single_pass(turns)
    return _explode_edits(planned).withColumnRenamed("conv", "conv_id")


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Return the repaired turns from :func:`plan_repairs` as ``conv_id``, ascending ``step``, ``role`` and ``text``."""
    return edits.where("edit != 'D'").select("conv_id", "step", "role", "text")


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Summarize :func:`plan_repairs` per ``conv_id``: violation counts, total ``cost`` and an ``audit`` edit string.

    ``gaps`` counts the missing turn numbers between the lowest and highest, and is null on bigint overflow. The audit
    string takes one byte per edit and is concatenated from segments that can be built in parallel.
    """
    metrics = {
        name: count_if(col("fault") == name)
        for name in ("blank", "duplicate", "truncated")
    }
    metrics |= {"illegal": count_if("is_illegal"), "cost": F.sum("cost")}
    segments = edits.groupBy(
        "conv_id", expr(f"step div {3 * TURNS_PER_CHUNK}").alias("stretch")
    ).agg(
        *[metric.alias(name) for name, metric in metrics.items()],
        F.min("turn").alias("lowest"),
        F.max("turn").alias("highest"),
        size(collect_set("turn")).alias("n_numbers"),
        array_join(_collect_sorted("edit", "step"), "").alias("audit"),
    )
    # Only a segment's lowest and highest turn numbers can also appear in another segment.
    endpoints = array_distinct(array_compact(array("lowest", "highest")))
    n_distinct_turns = F.sum(col("n_numbers") - size(endpoints)) + size(
        array_distinct(flatten(collect_list(endpoints)))
    )
    n_expected_turns = F.max("highest").cast("decimal(20,0)") - F.min("lowest") + 1
    return segments.groupBy("conv_id").agg(
        zeroifnull(n_expected_turns - n_distinct_turns)
        .try_cast("bigint")
        .alias("gaps"),
        *[F.sum(name).alias(name) for name in metrics],
        array_join(_collect_sorted("audit", "stretch"), "").alias("audit"),
    )
