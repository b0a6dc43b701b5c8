"""FP-growth (Han, Pei and Yin, 2000), parallelized by projecting and partitioning baskets by item (Li et al., 2008).

A *conditional pattern base* holds the more frequent items of the baskets that contain a given ``prefix``, as rows of
a ``tail`` and its count ``n_baskets``. Each base is mined independently in one task's prefix tree, regardless of
itemset length. Tasks emit *families*: frequent ``items``, plus ``optional`` items present in all of their baskets.
Adding any subset of those gives a frequent itemset with the same ``support``, and Spark enumerates the subsets.
"""

import itertools
import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, size, sort_array

from patronlens.workspace import repartition_by_keys

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FAMILIES_PER_BATCH = 10_000
# Each row expands the subsets of at most this many optional items. Larger families are first split across rows.
_OPTIONAL_ITEMS_PER_ROW = 10

_WeightedPaths = Sequence[tuple[Sequence, int]]


class PrefixTree:
    """An FP-tree that merges the common prefixes of weighted, consistently ordered item paths. Node 0 is the root."""

    def __init__(self, paths: Iterable[tuple[Iterable, int]]) -> None:
        self._edges = [(0, None)]
        self._counts = [0]
        self.nodes_of = defaultdict(list)
        children = {}
        for path, weight in paths:
            node = 0
            for item in path:
                parent = node
                node = children.setdefault((node, item), len(self._edges))
                if node == len(self._edges):
                    self._edges.append((parent, item))
                    self._counts.append(0)
                    self.nodes_of[item].append(node)
                self._counts[node] += weight

    def paths_to(self, item: object) -> _WeightedPaths:
        """Return the prefix path of each node of ``item``, excluding the item itself, with the node's weight."""
        paths = []
        for node in self.nodes_of[item]:
            path, ancestor = [], self._edges[node][0]
            while ancestor:
                ancestor, prefix_item = self._edges[ancestor]
                path.append(prefix_item)
            paths.append((path[::-1], self._counts[node]))
        return paths


def mine_families(
    paths: _WeightedPaths,
    items: list,
    optional: list,
    support: int,
    min_support: int,
    max_size: int | None,
) -> Iterator[tuple[list, list, int]]:
    """Yield the families of ``items`` and all its frequent extensions, given its ``support`` and conditional ``paths``.

    When ``max_size`` is set, no item is optional, so every family is a single itemset.
    """
    counts = Counter()
    for path, weight in paths if len(items) != max_size else ():
        for item in path:
            counts[item] += weight
    perfect_extensions = (
        [] if max_size else [item for item, count in counts.items() if count == support]
    )
    optional = optional + perfect_extensions
    yield items, optional, support
    if extensions := {
        item for item, count in counts.items() if count >= min_support
    }.difference(perfect_extensions):
        tree = PrefixTree(
            (filter(extensions.__contains__, path), weight) for path, weight in paths
        )
        for item in tree.nodes_of:
            yield from mine_families(
                tree.paths_to(item),
                [*items, item],
                optional,
                counts[item],
                min_support,
                max_size,
            )


def mine_conditional_bases(
    bases: DataFrame, group_cols: Sequence[str], max_size: int | None
) -> DataFrame:
    """Mine the families of each ``prefix``, given its ``support`` and the minimum support in the ``least`` column.

    Tails are ordered rarest item first. Each base is mined in a single task, so the caller must ensure it is small.
    """

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        paths = [
            (tail[::-1], n)
            for tail, n in zip(
                *table.select(["tail", "n_baskets"]).to_pydict().values()
            )
        ]
        prefix, support, min_support = (
            table[name][0].as_py() for name in ("prefix", "support", "least")
        )
        families = mine_families(paths, prefix, [], support, min_support, max_size)
        types = [table["tail"].type] * 2 + [pa.int64()]
        while batch := list(itertools.islice(families, _FAMILIES_PER_BATCH)):
            group_arrays = [
                pa.repeat(table[name][0], len(batch)) for name in group_cols
            ]
            yield pa.record_batch(
                [*group_arrays, *map(pa.array, zip(*batch), types)], schema.names
            )

    key_cols = [*group_cols, "prefix"]
    schema = bases.selectExpr(
        *group_cols, "tail AS items", "tail AS optional", "support"
    ).schema
    df = bases.select(*key_cols, "tail", "n_baskets", "support", "least")
    return (
        repartition_by_keys(df, *key_cols).groupBy(*key_cols).applyInArrow(mine, schema)
    )


def expand_families(families: DataFrame) -> DataFrame:
    """Expand ``families`` to one row per itemset, with sorted ``items`` and the family's other columns."""
    n_splits = (
        f"cast(pow(2, greatest(size(optional) - {_OPTIONAL_ITEMS_PER_ROW}, 0)) AS int)"
    )
    splits = families.withColumn("high", expr(f"explode(sequence(0L, {n_splits} - 1))"))
    low_bits = expr(
        f"explode(sequence(0, shiftleft(1, least(size(optional), {_OPTIONAL_ITEMS_PER_ROW})) - 1))"
    )
    subset = expr(
        f"filter(optional, (item, i) -> getbit(shiftleft(high, {_OPTIONAL_ITEMS_PER_ROW}) + low, i) = 1)"
    )
    itemsets = repartition_by_keys(splits, "items", "high").withColumn("low", low_bits)
    return itemsets.withColumn("items", sort_array(concat("items", subset))).drop(
        "optional", "high", "low"
    )


def count_itemsets_by_size(families: DataFrame) -> DataFrame:
    """Compute the exact itemset count ``n_sets`` per ``set_size`` and ``support``, without expanding ``families``."""
    family_counts = families.groupBy(
        size("items").alias("n_fixed"), size("optional").alias("n"), "support"
    ).count()
    binomial = """aggregate(slice(sequence(1, n + 1), 1, least(k, n - k)), 1L,
        (ways, i) -> cast(ways AS decimal(19, 0)) * (n - i + 1) div i)"""
    return (
        family_counts.withColumn("k", expr("explode(sequence(0, n))"))
        .groupBy(expr("n_fixed + k").alias("set_size"), "support")
        .agg(F.sum(col("count") * expr(binomial)).alias("n_sets"))
    )
