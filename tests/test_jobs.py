"""End-to-end tests for the CLI jobs and their reports, using synthetic input data."""

import datetime
import json

import pytest

from patronlens.cli import main
from patronlens.operators.graph.hub_labels import look_up_paths
from patronlens.plans.graph_sql import WEAK_POINTS
from patronlens.sources.csv_files import read_interactions, write_quoted_csv
from patronlens.sources.stored import VersionedFolder
from patronlens.sources.tables import read_table
from tests.examples import (
    EXPECTED_PREDICTIONS,
    TRAIN_RATINGS,
    TWO_COMMUNITY_EDGES,
    TWO_COMMUNITY_BETWEENNESS,
    VISITS,
)
from tests.support import assert_matches_sql, assert_rows, read_report_text

REVIEW_LINES = [
    json.dumps(
        dict(
            zip(
                ["user_id", "business_id", "stars", "useful", "text"],
                review,
                strict=True,
            )
        )
    )
    for review in [
        ("u1", "b1", 5.0, 2, "great"),
        ("u1", "b2", 2.0, 0, "ok"),
        ("u2", "b1", 5.0, 1, "très bon"),
        ("u2", "b3", 4.0, -1, ""),
        ("u10", "b9", 1.0, 0, "bad"),
    ]
]


@pytest.fixture
def run(spark):
    return lambda *arguments: main([str(argument) for argument in arguments])


@pytest.fixture
def file_of(tmp_path):
    def write_file(name, lines):
        text = "\n".join(
            line if isinstance(line, str) else ",".join(map(str, line))
            for line in lines
        )
        (tmp_path / name).write_text(text, encoding="utf-8")
        return tmp_path / name

    return write_file


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_profile(spark, run, file_of, out):
    run("profile", file_of("reviews.json", [*REVIEW_LINES, '{"cut": "of']), out)
    expected = {
        "n_review_useful": 2,
        "n_review_5_star": 2,
        "n_characters": 8,
        "n_user": 3,
        "top20_user": [["u1", 2], ["u2", 2], ["u10", 1]],
        "n_business": 4,
        "top20_business": [["b1", 2], ["b2", 1], ["b3", 1], ["b9", 1]],
    }
    assert out.read_text() == json.dumps(expected, indent=2)
    assert_rows(
        spark.read.parquet(f"{out}.rejects/reviews/*"),
        [("reviews.json", '{"cut": "of', "malformed")],
    )


def test_profile_without_reviews(run, file_of, out):
    run("profile", file_of("reviews.json", []), out)
    assert list(json.loads(out.read_text()).values()) == [0, 0, None, 0, [], 0, []]


def test_strict_mode_fails_on_invalid_record_without_writing_output(run, file_of, out):
    with pytest.raises(SystemExit, match="incomplete line in reviews.json"):
        run("profile", file_of("reviews.json", [*REVIEW_LINES, "{}"]), out, "--strict")
    assert not out.exists()


def test_report_does_not_overwrite_existing_output(run, file_of, out):
    out.write_text("keep")
    with pytest.raises(SystemExit, match="already exists"):
        run("profile", file_of("reviews.json", REVIEW_LINES), out)
    assert out.read_text() == "keep"


def test_state_ranking(run, file_of, out):
    states = {"b1": "AZ", "b2": "AZ", "b3": "NV", "b4": "CA", "b9": ""}
    business_lines = [
        json.dumps({"business_id": business, "state": state})
        for business, state in states.items()
    ]
    run(
        "rank-states",
        file_of("reviews.json", REVIEW_LINES),
        file_of("businesses.json", business_lines),
        out,
    )
    assert read_report_text(out) == "state,stars\nAZ,4.0\nNV,4.0\n,1.0\n"
    assert json.loads((out / "_top_states.json").read_text()) == ["AZ", "NV", ""]


@pytest.mark.parametrize(
    ("arguments", "body"),
    [
        (
            ("frequent-sets", "user", 2),
            "('a'), ('b'), ('c'), ('d')\n\n('a', 'b'), ('a', 'c'), ('b', 'c')\n\n('a', 'b', 'c')",
        ),
        (("frequent-sets", "business", 3), "('u1'), ('u2')\n\n('u1', 'u2')"),
        (("active-user-sets", 2, 3), "('a')"),
        (("active-user-sets", 3, 2), ""),
    ],
)
def test_itemset_report(run, file_of, out, arguments, body):
    run(*arguments, file_of("visits.csv", ["user_id,business_id", *VISITS]), out)
    assert (
        read_report_text(out) == f"Candidates: \n{body}\n\nFrequent Itemsets: \n{body}"
    )


def test_itemset_report_with_no_frequent_candidates(run, file_of, out):
    visits = ["user_id,business_id", *[(i, item) for i, item in enumerate("abcdef")]]
    with pytest.raises(SystemExit, match="chunks at most"):
        run(
            "frequent-sets",
            "user",
            2,
            file_of("visits.csv", visits),
            out,
            "--chunks",
            3,
        )
    run(
        "two-pass-sets", "user", 0, 2, file_of("visits.csv", visits), out, "--chunks", 3
    )
    assert (
        read_report_text(out)
        == "Candidates: \n('a'), ('b'), ('c'), ('d'), ('e'), ('f')\n\nFrequent Itemsets: \n"
    )


@pytest.mark.parametrize(("by", "row_threshold"), [("business", 0), ("user", 1)])
def test_two_pass_report_includes_globally_infrequent_candidates(
    run, file_of, out, by, row_threshold
):
    # Each chunk has four of the eight baskets, so its support threshold is half the global threshold of 6.
    baskets = {
        "a": "xy",
        "c": "xy",
        "e": "xy",
        "g": "xz",
        "b": "xz",
        "d": "xz",
        "f": "xz",
        "h": "yz",
    }
    visits = [
        (basket_id, item) for basket_id, items in baskets.items() for item in items
    ]
    visits = (
        [visit[::-1] for visit in visits]
        if by == "business"
        else [*visits, ("too small", "z")]
    )
    run(
        "two-pass-sets",
        by,
        row_threshold,
        6,
        file_of("visits.csv", ["user_id,business_id", *visits]),
        out,
    )
    candidates = "('x'), ('y'), ('z')\n\n('x', 'y'), ('x', 'z')"
    assert (
        read_report_text(out)
        == f"Candidates: \n{candidates}\n\nFrequent Itemsets: \n('x')"
    )


def test_two_pass_report_without_baskets(run, file_of, out):
    run(
        "two-pass-sets",
        "user",
        9,
        6,
        file_of("visits.csv", ["user_id,business_id", *VISITS]),
        out,
    )
    assert read_report_text(out) == "Candidates: \n\n\nFrequent Itemsets: \n"


@pytest.mark.parametrize("method", ["exact", "minhash"])
def test_similarity_report(run, file_of, out, method):
    run(
        "similar-businesses",
        file_of("ratings.csv", ["user_id, business_id, stars", *TRAIN_RATINGS]),
        out,
        "--method",
        method,
    )
    lines_at_threshold = "".join(
        f"{a}, {b}, 0.5\n" for a, b in ("ac", "ad", "bc", "bd", "cd")
    )
    assert (
        read_report_text(out)
        == f"business_id_1, business_id_2, similarity\na, b, 1.0\n{lines_at_threshold}"
    )


def test_empty_report_includes_header(run, file_of, out):
    run(
        "similar-businesses",
        file_of("ratings.csv", ["user_id, business_id, stars"]),
        out,
    )
    assert read_report_text(out) == "business_id_1, business_id_2, similarity\n"


@pytest.mark.parametrize(
    ("method", "n_lines", "line"),
    [
        ("als", 8, "u1,d,"),
        ("user_mean", 14, "u1,d,4.0"),
        ("user_cf", 14, "u4,b,1.5"),
        ("item_cf", 7, "u4,b,0.5"),
    ],
)
def test_prediction_report(run, file_of, out, method, n_lines, line):
    train_path = file_of(
        "train.csv", ["user_id, business_id, stars", ("u1", "a", 0), *TRAIN_RATINGS]
    )
    run(
        "predict",
        train_path,
        file_of(
            "test.csv",
            ["user_id, business_id", *EXPECTED_PREDICTIONS, *EXPECTED_PREDICTIONS],
        ),
        method,
        out,
    )
    header, *lines = read_report_text(out).splitlines()
    assert header == "user_id, business_id, prediction"
    assert (
        len([output_line for output_line in lines if output_line != header]) == n_lines
    )
    assert any(output_line.startswith(line) for output_line in lines)


def test_graph_reports(run, file_of, out, tmp_path):
    rows = [
        (user, f"{a}{b}{i}")
        for a, b in TWO_COMMUNITY_EDGES
        for user in (a, b)
        for i in range(2)
    ]
    path = file_of(
        "coreviews.csv", ["user_id,business_id", *rows, ("A", "FG0"), ("A", "FG0")]
    )
    run("communities", 2, path, tmp_path / "scores", out)
    run("betweenness", 2, path, tmp_path / "scores-alone")
    expected_scores = "".join(
        f"{tuple(edge)}, {float(score)}\n"
        for edge, score in TWO_COMMUNITY_BETWEENNESS.items()
    )
    assert (
        read_report_text(tmp_path / "scores")
        == read_report_text(tmp_path / "scores-alone")
        == expected_scores
    )
    assert read_report_text(out) == "'A', 'B', 'C'\n'D', 'E', 'F', 'G'\n"


def test_load_reviews_is_idempotent(spark, run, file_of, out):
    path = file_of("reviews.json", ["", REVIEW_LINES[0], "oops"])
    run("load-reviews", path, out)
    run("load-reviews", path, out)
    reviews, quarantine = VersionedFolder(spark, str(out)).read_tables(
        "reviews", "quarantine"
    )
    assert_rows(reviews, [(1, "u1", "b1", 5.0, 2, "great")])
    assert_rows(
        quarantine,
        [(0, "reviews.json", "", "blank"), (2, "reviews.json", "oops", "malformed")],
    )


def test_load_ratings_is_idempotent(spark, run, file_of, out):
    path = file_of(
        "ratings.csv", ["user_id, business_id, stars", "u,a,4", "u,b,many", "u;c;1"]
    )
    run("load-ratings", path, out)
    run("load-ratings", path, out)
    ratings, pairs, quarantine = VersionedFolder(spark, str(out)).read_tables(
        "ratings", "interactions", "quarantine"
    )
    assert_rows(ratings, [(1, "u", "a", 4.0)])
    assert_rows(pairs, [(1, "u", "a"), (2, "u", "b")])
    assert_rows(quarantine, [(3, "ratings.csv", "u;c;1", "rejected")])


def test_ratings_extracted_by_field_name_round_trip(spark, run, file_of, out):
    valid_rows = [
        ("u", "b", 4),
        ("u", "b", 4),
        (' "é', "b ", " -.5e1 "),
        ("u", "c", 0),
        ("u", "d", 1e300),
    ]
    invalid_rows = [
        ("", "b", 1),
        ("u,v", "b", 1),
        ("u", "b\r", 1),
        (7, "b", 1),
        ("u", "b", "1e999"),
        ("u", "b", True),
    ]
    lines = [
        json.dumps(dict(zip(["by.who", "raw_line", "Score"], row, strict=True)))
        for row in valid_rows + invalid_rows
    ]
    for input_lines in (lines[:1], [*lines, "", "{"]):
        run(
            "extract-ratings",
            "by.who",
            "raw_line",
            "Score",
            file_of("reviews.json", input_lines),
            out,
        )
    version_dir = VersionedFolder(spark, str(out)).current()
    ratings = read_interactions(
        spark, f"{version_dir}/ratings", rated=True, strict=True
    )
    assert_rows(
        ratings,
        [(user, business, float(stars)) for user, business, stars in valid_rows],
    )
    quarantined = spark.read.parquet(f"{version_dir}/quarantine").select(
        "file_name", "raw_line"
    )
    assert_rows(
        quarantined, [("reviews.json", line) for line in input_lines[len(valid_rows) :]]
    )


def test_weak_points_output_is_written_and_replaced_on_rerun(
    spark, run, file_of, odd_dir, tmp_path
):
    output_folder = VersionedFolder(spark, str(tmp_path / "out"))
    write_quoted_csv(read_table(spark, odd_dir, "coreviews"), str(tmp_path / "in"))
    run("weak-points", 4, tmp_path / "in", output_folder.path, "--dialect", "quoted")
    assert (
        assert_matches_sql(*output_folder.read_tables("links"), odd_dir, WEAK_POINTS)
        > 0
    )
    rows = [(user, "".join(edge)) for edge in TWO_COMMUNITY_EDGES for user in edge]
    run(
        "weak-points",
        1,
        file_of("circles.csv", ["user_id,business_id", *rows]),
        output_folder.path,
    )
    edges, articulation_points = output_folder.read_tables("links", "cut_users")
    assert_rows(edges.where("is_bridge"), [("B", "D", "B", "D", 2, True, True, True)])
    assert_rows(articulation_points, [("B", "A", 2, 2, 8), ("D", "A", 2, 3, 9)])


def test_saved_path_index_supports_lookups(spark, run, frame, file_of, tmp_path):
    rows = [(user, "".join(edge)) for edge in TWO_COMMUNITY_EDGES for user in edge]
    run(
        "path-index",
        1,
        file_of("circles.csv", ["user_id,business_id", *rows]),
        tmp_path / "out",
    )
    (labels,) = VersionedFolder(spark, str(tmp_path / "out")).read_tables("labels")
    query_pairs = frame([("A", "F"), ("G", "E")], "source_id string, target_id string")
    assert_rows(
        look_up_paths(labels, query_pairs), [("A", "F", 3, 1), ("G", "E", 2, 2)]
    )


def test_hot_business_communities_are_saved_without_expanding_edges(
    spark, run, file_of, tmp_path
):
    rows = [(f"regular {n:03}", "hot") for n in range(600)] + [
        (user, "corner shop") for user in "ABC"
    ]
    visits_path = file_of(
        "visits.csv", ["user_id,business_id", *rows, *rows, ("passer-by", "hot")]
    )
    run("crowd-communities", 4, visits_path, tmp_path / "out", "--count-repeats")
    output_folder = VersionedFolder(spark, str(tmp_path / "out"))
    class_edges, members, users, communities = output_folder.read_tables(
        "class_links", "class_members", "users", "communities"
    )
    assert_rows(
        class_edges.select("level", "n_links"), [("crowd", 179_700), ("twins", 3)]
    )
    assert_rows(users, map(tuple, members.select("user_id", "class_id").collect()))
    assert_rows(
        communities.select("community", "n_users", "inner_links"),
        [("regular 000", 600, 179_700), ("A", 3, 3)],
    )
