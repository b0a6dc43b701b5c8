"""Tests comparing frequent itemset mining with hand-computed and brute-force results."""

import math
import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from patronlens.operators import itemsets
from patronlens.operators.fp_growth import count_itemsets_by_size, mine_families
from patronlens.plans import itemsets as analyses
from patronlens.sources.tables import INTERACTIONS_SCHEMA, read_table
from patronlens.workspace import materialize
from tests import brute_force
from tests.examples import VISITS, deterministic_settings
from tests.support import (
    assert_rows,
    get_data_dir,
    rows_of,
    track_rows_shuffled,
    stages_run,
)

BASKETS_SCHEMA = "basket_id string, item string"


def make_random_baskets(seed: int) -> set[tuple[str, str]]:
    """Generate small baskets, most containing a hot item, plus three large baskets containing most items."""
    rng = random.Random(seed)
    rows = {
        (f"u{i}", f"i{int(rng.expovariate(0.15))}")
        for i in range(50)
        for _ in range(rng.randint(1, 9))
    }
    rows |= {(f"u{i}", "hot") for i in range(40)}
    return rows | {
        (f"big{i}", f"i{item}")
        for i in range(3)
        for item in range(40)
        if rng.random() < 0.8
    }


def test_mines_only_baskets_above_row_threshold(frame):
    active_baskets = itemsets.filter_baskets(
        frame([*VISITS, ("u3", None)], INTERACTIONS_SCHEMA), 2
    )
    expected = [
        (["a"], 3),
        *[(list(items), 2) for items in ("b", "c", "ab", "ac", "bc", "abc")],
    ]
    assert_rows(itemsets.mine_frequent_itemsets(active_baskets, 2), expected)


@pytest.mark.parametrize(("support", "large_basket"), [(4, 3), (5, 15), (4, 1000)])
def test_deferring_large_baskets_preserves_all_itemsets(frame, support, large_basket):
    rows = make_random_baskets(large_basket)
    actual = itemsets.mine_frequent_itemsets(
        frame(rows, BASKETS_SCHEMA), support, large_basket=large_basket
    )
    assert_rows(actual, brute_force.count_frequent_itemsets(rows, support))


@pytest.mark.parametrize("max_size", [None, 3])
def test_splits_projection_exceeding_fp_tree_limit(frame, monkeypatch, max_size):
    monkeypatch.setattr(itemsets, "TREE_ITEMS", 25)
    rows = make_random_baskets(1)
    expected = [
        row
        for row in brute_force.count_frequent_itemsets(rows, 4)
        if len(row[0]) <= (max_size or math.inf)
    ]
    assert_rows(
        itemsets.mine_frequent_itemsets(
            frame(rows, BASKETS_SCHEMA), 4, max_size=max_size
        ),
        expected,
    )


@deterministic_settings
@given(st.lists(st.sets(st.sampled_from("abcdefg")), max_size=12), st.integers(1, 4))
def test_fp_tree_families_contain_each_frequent_itemset_once(baskets, support):
    families = mine_families(
        [(sorted(basket), 1) for basket in baskets],
        [],
        [],
        len(baskets) + 1,
        support,
        None,
    )
    actual = [
        (sorted([*items, *subset]), n)
        for items, optional_items, n in families
        for size in range(len(optional_items) + 1)
        for subset in combinations(optional_items, size)
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert sorted(actual)[1:] == sorted(
        brute_force.count_frequent_itemsets(rows, support)
    )


def make_long_pattern_baskets(size: int) -> set[tuple[str, str]]:
    """Generate three baskets containing the full pattern and six that each omit at most one item."""
    return {
        (f"u{i}", f"i{item:02}")
        for i in range(-3, 6)
        for item in range(size)
        if item != i
    }


def test_stage_count_does_not_scale_with_pattern_length(spark, frame):
    n_stages = []
    for size in (4, 14):
        with stages_run(spark) as stage_count:
            actual = rows_of(
                itemsets.mine_frequent_itemsets(
                    frame(make_long_pattern_baskets(size), BASKETS_SCHEMA), 3
                )
            )
        n_stages.append(stage_count())
        assert sorted(actual) == sorted(
            brute_force.count_frequent_itemsets(make_long_pattern_baskets(size), 3)
        )
    assert n_stages[1] <= n_stages[0] + 2


def test_counts_a_trillion_itemsets_without_enumeration(frame):
    rows = [(user, f"i{item}") for user in "uvw" for item in range(40)]
    counts_by_size = count_itemsets_by_size(
        itemsets.mine_frequent_families(frame(rows, BASKETS_SCHEMA), 2)
    )
    assert_rows(
        counts_by_size, [(size, 3, math.comb(40, size)) for size in range(1, 41)]
    )


def test_support_counting_for_popular_items_avoids_row_explosion(spark, frame):
    n_baskets = 70_000
    divisors = [2, 3, 4, 5, 6, 7, 10, 69_997]
    numbers = spark.range(1, n_baskets + 1).withColumn(
        "divisor", explode(lit(divisors))
    )
    baskets = numbers.where("id % divisor = 0").selectExpr(
        "string(id) AS basket_id", "string(divisor) AS item", "id"
    )
    baskets = materialize(
        baskets.union(
            spark.range(1, n_baskets, 2).selectExpr("string(id)", "'odd'", "id")
        )
    )
    items_by_subset = {
        subset: sorted(map(str, subset))
        for size in (1, 2, 3, 4, 5)
        for subset in combinations(divisors, size)
    }
    candidates = frame(
        [
            (items,)
            for items in [*items_by_subset.values(), ["2", "odd"], ["2", "unknown"]]
        ],
        "items array<string>",
    )
    with track_rows_shuffled(spark) as rows_shuffled:
        actual = materialize(
            itemsets.count_itemset_support(baskets, candidates, col("id") % 3 - 2)
        )
    matches = [
        (items, range(math.lcm(*subset), n_baskets + 1, math.lcm(*subset)))
        for subset, items in items_by_subset.items()
    ]
    assert_rows(
        actual,
        [
            (items, sum(basket_id % 3 - 2 for basket_id in basket_ids))
            for items, basket_ids in matches
            if basket_ids
        ],
    )
    assert (
        rows_shuffled()
        < 3 * baskets.count()
        < sum(len(items) * len(basket_ids) for items, basket_ids in matches)
    )


@pytest.mark.parametrize("max_size", [1, 2, 3])
def test_max_size(frame, max_size):
    rows = make_random_baskets(2)
    expected = [
        row
        for row in brute_force.count_frequent_itemsets(rows, 4)
        if len(row[0]) <= max_size
    ]
    assert_rows(
        itemsets.mine_frequent_itemsets(
            frame(rows, BASKETS_SCHEMA), 4, max_size=max_size
        ),
        expected,
    )


@pytest.mark.parametrize("support", [1, 6])
def test_extreme_support_thresholds(frame, support):
    actual = itemsets.mine_frequent_itemsets(
        itemsets.build_basket_items(frame(VISITS, INTERACTIONS_SCHEMA)), support
    )
    assert_rows(actual, brute_force.count_frequent_itemsets(VISITS, support))


def test_son_matches_brute_force(frame):
    rows = make_random_baskets(3)
    candidate_counts = rows_of(
        itemsets.mine_son_itemsets(frame(rows, BASKETS_SCHEMA), 12, n_chunks=3)
    )
    assert sorted(
        (items, n) for items, n, is_frequent in candidate_counts if is_frequent
    ) == sorted(brute_force.count_frequent_itemsets(rows, 12))
    assert not all(is_frequent for _, _, is_frequent in candidate_counts)


def test_apriori_generates_all_pairs_from_singletons(frame):
    singletons = frame([([item],) for item in "abc"], "items array<string>")
    assert_rows(
        itemsets.generate_apriori_candidates(singletons, 2),
        [(list(pair),) for pair in ("ab", "ac", "bc")],
    )


def test_itemsets_sort_by_size_then_lexicographically(frame):
    expected = [["135"], ["52"], ["a"], ["135", "52"], ["135", "a"], ["135", "52", "a"]]
    reversed_df = frame(
        [(items,) for items in reversed(expected)], "items array<string>"
    )
    assert [
        row["items"] for row in itemsets.sort_itemsets(reversed_df).collect()
    ] == expected


def test_support_must_be_positive(frame):
    with pytest.raises(ValueError, match="support"):
        itemsets.mine_frequent_itemsets(frame([], BASKETS_SCHEMA), 0)


def test_son_rejects_per_chunk_support_below_three(frame):
    with pytest.raises(itemsets.TooManyChunksError, match="2 chunks at most"):
        itemsets.mine_son_itemsets(frame([], BASKETS_SCHEMA), 8, n_chunks=3)


def test_sampled_mining_uses_representative_half_of_baskets(spark):
    data_dir = get_data_dir("sf0.01")
    baskets = itemsets.build_basket_items(read_table(spark, data_dir, "visits"))
    all_rows = rows_of(baskets)
    sampled_rows = rows_of(itemsets.sample_baskets(baskets, 0.5))
    all_baskets = brute_force.group_into_sets(all_rows)
    sampled_baskets = brute_force.group_into_sets(sampled_rows)
    assert 0.44 < len(sampled_baskets) / len(all_baskets) < 0.56
    assert all(
        all_baskets[basket_id] == items for basket_id, items in sampled_baskets.items()
    )
    expected = [
        (",".join(items), len(items), 2 * n)
        for items, n in brute_force.count_frequent_itemsets(sampled_rows, 4)
    ]
    assert_rows(analyses.sampled_frequent_sets(spark, data_dir), expected)
    assert {
        ",".join(items)
        for items, _ in brute_force.count_frequent_itemsets(all_rows, 24)
    } <= {row[0] for row in expected}
