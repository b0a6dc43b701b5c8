"""Tests for predictions that group sets with identical ratings on hot (high-frequency) members."""

import random

import pytest

from patronlens.operators.crowds import find_hot_members
from patronlens.sources.tables import read_tables
from patronlens.workspace import materialize
from tests.support import assert_rows

N_ROWS = 60_000


def test_excludes_borderline_hot_members_to_avoid_fragmenting_groups(spark):
    member_expr = "explode(array('hot', 'also hot', concat('a', id div 12), concat('b', id % 250))) AS member"
    ratings_df = materialize(
        spark.range(3000).selectExpr("id", member_expr, "double(id % 3) AS stars")
    )
    hot_members_df, n_hot_members = find_hot_members(ratings_df, "stars", popular=10)
    assert_rows(hot_members_df, [("hot",), ("also hot",)])
    assert n_hot_members == 2
