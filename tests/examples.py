"""Small test inputs with hand-computed expected results, and edge-case values."""

import math

import numpy as np
import pyarrow as pa
from hypothesis import settings
from hypothesis import strategies as st

from patronlens.operators.graph.kernels import encode_links


def parse_edges(text: str) -> list[tuple[str, str]]:
    return [(a, b) for a, b in text.split()]


def to_edge_arrays(
    edges: list[tuple[str, str]],
) -> tuple[list[str], np.ndarray, np.ndarray]:
    ids, src, dst = encode_links(
        pa.table(list(zip(*edges, strict=True)), names=["src", "dst"])
    )
    return ids.to_pylist(), src, dst


edge_list_strategy = st.sets(
    st.sets(st.sampled_from("abcdefghi"), min_size=2, max_size=2)
    .map(sorted)
    .map(tuple),
    min_size=1,
    max_size=18,
).map(sorted)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)

EDGES_SCHEMA = "src string, dst string"
EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "135",
    "52",
    "-x",
    "é",
    "Ｑ",
    "𝔃",
    'say "hi"',
    "it's",
    "back\\slash",
    "null",
]
EDGE_CASE_STARS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 2.25, 3.3]

VISITS = [
    (f"u{i}", item)
    for i, items in enumerate(["abc", "abc", "ab", "add", "d"], 1)
    for item in items
]

TWO_COMMUNITY_EDGES = parse_edges("AB AC BC BD DE DF DG EF FG")
TWO_COMMUNITY_BETWEENNESS = {
    "BD": 12,
    "AB": 5,
    "BC": 5,
    "DE": 4.5,
    "DG": 4.5,
    "DF": 4,
    "EF": 1.5,
    "FG": 1.5,
    "AC": 1,
}
# Four components: two bridged communities, a ladder with many tied shortest paths, a 4-cycle and a single edge.
MULTI_COMPONENT_EDGES = TWO_COMMUNITY_EDGES + parse_edges(
    "ab bc cd ef fg gh ae bf cg dh hi 12 23 34 14 Ｑ𝔃"
)

RATING_MATRIX = {"u1": "534 ", "u2": "4235", "u3": "15 2", "u4": "  34"}
TRAIN_RATINGS = [
    (user, business, float(stars))
    for user, row in RATING_MATRIX.items()
    for business, stars in zip("abcd", row, strict=True)
    if stars != " "
]
# (user, business) -> (user mean, user-based prediction, item-based prediction)
EXPECTED_PREDICTIONS = {
    ("u1", "d"): (4.0, 5.0, 2.666667),
    ("u3", "c"): (2.666667, 2.970744, 2.444444),
    ("u4", "a"): (3.5, 3.5, 3.5),
    ("u4", "b"): (3.5, 1.5, 0.5),
    ("u1", "z"): (4.0, 4.0, 4.0),
    ("u9", "a"): (2.7, 2.7, 3.333333),
    ("u9", "z"): (2.7, 2.7, 2.5),
}
