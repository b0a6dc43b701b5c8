"""Apply URL allowlists and blocklists using a sort-merge range join.

With the host labels reversed, each rule covers the interval of all keys that have the rule's key as a prefix.
Rules and URLs are sorted together, and a single sweep maintains a stack of the open, nested rule intervals.
Neither side is broadcast, so both can be arbitrarily large.
"""

import bisect
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    substring,
    translate,
)

from patronlens.operators.joins import join_aggregate
from patronlens.workspace import (
    materialize_counted,
    materialize_with_metric,
    get_shuffle_partitions,
)

# Sampling settings for choosing range partition boundaries. They affect partition balance, not the results.
_SAMPLES_PER_RANGE = 50
_SAMPLED_CHARACTERS = 200


def parse_host_and_path(url: Column) -> list[Column]:
    """Extract the ``host`` after the first ``://`` and the ``path`` up to ``?`` or ``#``; both are empty without ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_labels() -> Column:
    return reverse(split("host", r"\."))


def _build_sort_key(labels: Column) -> Column:
    """Build a key like ``org.example?/path``. Hosts cannot contain ``?``, so a prefix match never ends mid-label."""
    return concat(array_join(labels, "."), lit("?"), "path")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return one row per rule with its ``key``, host ``depth`` in labels, and a ``ruling`` that sorts by precedence."""
    rules = rules.where(
        (col("host") != "") & col("verdict").isin("allow", "block")
    ).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule = concat("host", "path")
    rules = (
        rules.where(~rule.rlike("[?#]"))
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    ruling = struct(
        length(rule).alias("length"),
        length("host").alias("reach"),
        rule.alias("rule"),
        "verdict",
    )
    return rules.select(
        _build_sort_key(_reversed_host_labels()).alias("key"),
        size(_reversed_host_labels()).alias("depth"),
        ruling.alias("ruling"),
    )


def _build_lookup_points(urls: DataFrame, depths: list[int]) -> DataFrame:
    """Build a lookup ``key`` for each URL's host and parent domains, limited to the ``depths`` that occur in the rules.

    The host is appended to the key so that a path shared by many hosts can be spread across partitions, avoiding skew.
    """
    points = urls.withColumn("depth", explode(lit(depths).cast("array<int>")))
    key = concat(
        _build_sort_key(F.slice(_reversed_host_labels(), 1, col("depth"))),
        lit("#"),
        "host",
    )
    return points.where(col("depth") <= size(_reversed_host_labels())).select(
        key.alias("key"), "host", "path"
    )


def _range_partition_by_key(intervals: DataFrame, points: DataFrame) -> DataFrame:
    """Union, range-partition and sort both inputs by key, replicating each interval to every partition it overlaps."""
    points, n_points = materialize_counted(points)
    fraction = min(
        1.0,
        _SAMPLES_PER_RANGE
        * get_shuffle_partitions(points.sparkSession)
        / max(n_points, 1),
    )
    sample = points.sample(fraction=fraction, seed=0).select(
        substring("key", 1, _SAMPLED_CHARACTERS)
    )
    bounds = sorted(key for (key,) in sample.collect())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]

    def find_overlapping_partitions(key: str) -> list[int]:
        last_partition = bisect.bisect_right(
            bounds, key, key=lambda bound: bound[: len(key)]
        )
        return list(range(bisect.bisect_right(bounds, key), last_partition + 1))

    @arrow_udf("array<int>")
    def get_partition_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            map(find_overlapping_partitions, keys.to_pylist()), pa.list_(pa.int32())
        )

    combined = intervals.drop("depth").unionByName(points, allowMissingColumns=True)
    combined = combined.withColumn(
        "range", explode(get_partition_ids("key"))
    ).repartitionById(len(bounds) + 1, "range")
    return combined.sortWithinPartitions("key")


def _sweep_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each point that falls within an interval, along with the ``ruling`` of the innermost such interval."""
    stack = []
    for batch in batches:
        matched_indices, rulings = [], []
        for row_index, (key, ruling) in enumerate(
            zip(batch["key"].to_pylist(), batch["ruling"].to_pylist(), strict=True)
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if ruling:
                stack.append((key, ruling))
            elif stack:
                matched_indices.append(row_index)
                rulings.append(stack[-1][1])
        matched = batch.select(["host", "path"]).take(
            pa.array(matched_indices, pa.int32())
        )
        yield matched.append_column("ruling", pa.array(rulings, batch["ruling"].type))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, highest-precedence matching ``rule`` (or null) and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block). A rule matches URLs on its host or
    any subdomain whose path starts with the rule's path. Precedence goes to the longest rule, then the longer host,
    then block. The verdict is ``default`` if no rule matches, or if the URL is null or lacks ``://``.

    A rule with a null path matches all paths, and a rule without a host or verdict is ignored. Null and duplicate
    ids get no special handling, URLs can be of any length, and empty input produces empty output.
    Other columns are ignored, so their names cannot conflict.
    """
    urls = pages.select(
        col(id_column).alias("id"), *parse_host_and_path(col(url_column))
    )
    intervals, depths = materialize_with_metric(
        _build_rule_intervals(rules), collect_set("depth")
    )
    partitioned = _range_partition_by_key(
        intervals,
        _build_lookup_points(urls.select("host", "path").distinct(), depths or []),
    )
    matches = partitioned.mapInArrow(
        _sweep_intervals, partitioned.select("host", "path", "ruling").schema
    )
    best_matches = matches.groupBy("host", "path").agg(F.max("ruling").alias("ruling"))
    return join_aggregate(urls, best_matches, ["host", "path"], "left").select(
        col("id").alias(id_column),
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", lit(default)).alias("verdict"),
    )
