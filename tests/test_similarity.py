"""Compare set overlaps, exact similarity and MinHash with brute-force results."""

import random
from collections import Counter

import pytest

from patronlens.jobs.similarity import BusinessSimilarityStore
from patronlens.operators import minhash, similarity
from patronlens.operators.joins import join_shared_values
from patronlens.operators.overlap import (
    find_shared_members,
    find_shared_members_for_queries,
)
from patronlens.plans import predictions_sql, similarity_sql
from patronlens.plans import similarity as analyses
from patronlens.plans.predictions import similar_business_predictions
from patronlens.sources.tables import INTERACTIONS_SCHEMA, read_table
from patronlens.workspace import materialize
from tests import brute_force
from tests.support import assert_matches_sql, assert_rows, rows_of

MEMBERS_SCHEMA = "id string, member string"
BUSINESS_USER_PAIRS = [
    (business, f"u{user}")
    for business, users in zip("abcd", ["123", "123", "124", "234"])
    for user in users
]


def make_random_sets(seed: int) -> list[tuple[str, str]]:
    """Generate sets of 1 to 40 members with heavily skewed member frequencies, each with a near-duplicate set."""
    rng = random.Random(seed)
    rows = set()
    for i in range(60):
        members = {
            f"m{int(rng.paretovariate(0.5)) % 150}"
            for _ in range(rng.choice([1, 2, 3, 5, 12, 40]))
        }
        rows |= {(f"s{i}", member) for member in members}
        rows |= {(f"t{i}", member) for member in sorted(members) if rng.random() < 0.7}
    return sorted(rows)


@pytest.mark.parametrize(
    ("min_shared", "popular", "wanted"),
    [
        (1, 10, None),
        (2, 1, None),
        (2, 30, None),
        (4, 10, None),
        (3, 10, {"s5", "t5", "t40"}),
        (2, 999, {"t9"}),
    ],
)
def test_deferring_hot_members_preserves_overlap_counts(
    frame, min_shared, popular, wanted
):
    rows = make_random_sets(min_shared)
    members = materialize(
        frame([(*row, "/".join(row)) for row in rows], f"{MEMBERS_SCHEMA}, note string")
    )
    target_ids = wanted and frame([(id_,) for id_ in wanted], "id string")
    shared = find_shared_members(
        members, min_shared, involving=target_ids, popular=popular
    )
    actual = rows_of(shared.select("id_1", "id_2", "member", "note_1", "note_2"))
    assert all(
        notes == [f"{a}/{member}", f"{b}/{member}"] for a, b, member, *notes in actual
    )
    counts = Counter(row[:2] for row in actual)
    assert {pair: n for pair, n in counts.items() if n >= min_shared} == {
        (a, b): n
        for a, b, n, _ in brute_force.compute_jaccard_pairs(rows)
        if n >= min_shared and (not wanted or {a, b} & wanted)
    }


@pytest.mark.parametrize("popular", [2, 8, 999])
def test_query_overlaps_cover_sets_containing_member_with_either_strategy(
    frame, popular
):
    rows = make_random_sets(9)
    rng = random.Random(popular)
    sets = brute_force.group_into_sets(rows)
    queries = {
        (rng.choice(sorted(sets)), f"m{rng.randrange(12)}") for _ in range(90)
    } | {("unknown", "m1")}
    actual = rows_of(
        find_shared_members_for_queries(
            frame(rows, MEMBERS_SCHEMA), frame(queries, MEMBERS_SCHEMA), popular
        ).select("id_1", "id_2")
    )
    overlaps = {
        (a, b): n for a, b, n, _ in brute_force.compute_jaccard_pairs(rows) if n >= 2
    }
    counts = {pair: n for pair, n in Counter(actual).items() if n >= 2}
    required_pairs = {
        tuple(sorted((query_id, other_id)))
        for query_id, member in queries
        for other_id in sets
        if member in sets[other_id]
    }
    assert (
        counts.items() <= overlaps.items()
        and required_pairs & overlaps.keys() <= counts.keys()
    )


@pytest.mark.parametrize(
    ("threshold", "large_set"),
    [(0.1, 999), (1 / 3, 4), (0.5, 4), (0.7, 999), (1.0, 999)],
)
def test_similar_pairs_match_brute_force(frame, threshold, large_set):
    rows = make_random_sets(large_set)
    actual = similarity.similar_pairs(
        materialize(frame(rows, MEMBERS_SCHEMA)), threshold, large_set=large_set
    )
    assert_rows(
        actual,
        [
            pair
            for pair in brute_force.compute_jaccard_pairs(rows)
            if pair[3] >= threshold
        ],
    )


def test_nearest_sets_with_member_shared_by_all_sets(frame):
    rows = make_random_sets(5) + [
        (f"lone{i}", f"own{i}-{j}") for i in range(20) for j in range(i % 3 + 1)
    ]
    rows += [(id_, "everywhere") for id_ in brute_force.group_into_sets(rows)]
    neighbours_by_id = brute_force.group_into_sets(
        (set_id, (-score, neighbour_id))
        for a, b, _, score in brute_force.compute_jaccard_pairs(rows)
        for set_id, neighbour_id in ((a, b), (b, a))
    )
    expected = [
        (set_id, neighbour_id, -score, rank)
        for set_id, neighbours in neighbours_by_id.items()
        for rank, (score, neighbour_id) in enumerate(sorted(neighbours)[:3], 1)
    ]
    assert_rows(
        similarity.find_nearest_sets(materialize(frame(rows, MEMBERS_SCHEMA)), 3),
        expected,
    )


@pytest.fixture(scope="module")
def copies_dir(spark, odd_dir, tmp_path_factory):
    """Write the edge-case ratings and test pairs, with two businesses duplicated 60 times under new ids."""
    data_dir = str(tmp_path_factory.mktemp("copies"))
    for name in ("ratings", "test_pairs"):
        df = read_table(spark, odd_dir, name)
        exploded = df.where("business_id IN ('b0', 'b3')").selectExpr(
            "*", "explode(sequence(1, 60)) AS i"
        )
        copies = exploded.selectExpr(
            "row_id + 1000 * i", "user_id", "concat(i, business_id)", "stars + i % 3"
        )
        df.union(copies).toPandas().to_parquet(f"{data_dir}/{name}.parquet")
    return data_dir


@pytest.mark.parametrize(
    ("analysis", "sql"),
    [
        (analyses.nearest_businesses, similarity_sql.NEAREST_BUSINESSES),
        (analyses.similar_business_groups, similarity_sql.SIMILAR_BUSINESS_GROUPS),
        (analyses.lsh_recall_report, similarity_sql.LSH_RECALL_REPORT),
        (similar_business_predictions, predictions_sql.SIMILAR_BUSINESS_PREDICTIONS),
    ],
    ids=["nearest", "groups", "recall", "predictions"],
)
def test_results_match_sql_with_large_groups_of_identical_sets(
    spark, copies_dir, analysis, sql
):
    assert_matches_sql(analysis(spark, copies_dir), copies_dir, sql)


@pytest.mark.parametrize("long_list", [0, 5, 999])
def test_join_shared_values_returns_same_rows_from_either_side(frame, long_list):
    rows = make_random_sets(7)
    sets = brute_force.group_into_sets(rows)
    members = materialize(frame(rows, MEMBERS_SCHEMA))
    pairs = [(f"s{i}", f"t{j}") for i in range(20) for j in range(20)] + [
        ("s1", "unknown")
    ] * 2
    join_sides = [members.withColumnRenamed("id", name) for name in "ab"]
    actual = join_shared_values(
        frame(pairs, "a string, b string"), *join_sides, "a", "b", "member", long_list
    )
    assert_rows(
        actual.select("a", "b", "member"),
        [(a, b, member) for a, b in pairs for member in sets[a] & sets[b]],
    )


def test_jaccard_similarity_includes_disjoint_pairs(frame):
    members = frame([*BUSINESS_USER_PAIRS, ("e", "u9")], MEMBERS_SCHEMA)
    pairs = frame([("a", "d"), ("a", "e")], "id_1 string, id_2 string")
    assert_rows(
        similarity.with_jaccard_similarity(pairs, members),
        [("a", "d", 2, 0.5), ("a", "e", 0, 0.0)],
    )


def test_signatures_and_bands_match_hand_computed_values(frame):
    members = frame(BUSINESS_USER_PAIRS, MEMBERS_SCHEMA)
    multipliers = [1, 2, 3, 6, 9]
    signatures = minhash.compute_signatures(members, multipliers)
    signature_ab = [1, 1, 0, 1, 1]
    signature_cd = [0, 1, 0, 1, 0]
    assert_rows(
        signatures,
        [
            ("a", signature_ab),
            ("b", signature_ab),
            ("c", signature_cd),
            ("d", signature_cd),
        ],
    )
    assert_rows(
        minhash.build_lsh_bands(signatures).where("id = 'a'"),
        [("a", 0, 1, 1), ("a", 1, 0, 1)],
    )
    assert_rows(
        minhash.similar_items(members, 0.5, multipliers),
        brute_force.compute_jaccard_pairs(BUSINESS_USER_PAIRS),
    )


def test_large_bucket_results_match_pairwise_scoring(frame):
    members = materialize(frame(make_random_sets(8), MEMBERS_SCHEMA))
    multipliers = minhash.MULTIPLIERS[:6]
    expected = (
        minhash.score_lsh_candidates(members, multipliers)
        .where("similarity >= 0.5")
        .drop("n_bands")
    )
    assert_rows(
        minhash.similar_items(members, 0.5, multipliers, large_bucket=4),
        rows_of(expected),
    )


def test_there_are_119_ascending_multipliers():
    assert len(minhash.MULTIPLIERS) == 119
    assert list(minhash.MULTIPLIERS) == sorted(set(minhash.MULTIPLIERS))


def test_stored_pairs_match_rebuild_after_interrupted_and_replayed_batches(
    spark, frame, tmp_path
):
    rows = make_random_sets(6)
    interrupted_batch, replayed_batch = (
        [row for i, row in enumerate(rows) if row[0].endswith(digit) and i % 2]
        for digit in "12"
    )
    initial_batch, interrupted_batch, replayed_batch = (
        frame([(user, business) for business, user in batch], INTERACTIONS_SCHEMA)
        for batch in (
            set(rows) - {*interrupted_batch, *replayed_batch},
            interrupted_batch,
            replayed_batch,
        )
    )
    store = BusinessSimilarityStore(spark, str(tmp_path))
    store.add_ratings(initial_batch)
    store.raters.by_user.add(interrupted_batch)
    store.add_ratings(replayed_batch)
    store.add_ratings(replayed_batch)
    assert_rows(
        store.read(),
        [pair for pair in brute_force.compute_jaccard_pairs(rows) if pair[3] >= 0.5],
    )
    assert store.pairs.last_number() == 2
