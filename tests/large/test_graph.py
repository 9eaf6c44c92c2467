"""Test that frontier expansion in a large graph shuffles only the memberships it reaches."""

from __future__ import annotations

from pitlake.operators.graph import (
    build_clique_memberships,
    salt_memberships,
    expand_frontier,
)
from tests.large.support import count_shuffled_rows
from tests.support import assert_rows


def test_unreached_memberships_are_not_shuffled(large):
    df = large.range(600).selectExpr("if(id < 4, 0, id DIV 2) AS team", "id AS driver")
    memberships_df = build_clique_memberships(
        df.union(df.filter("driver < 6")), ["team"], "driver"
    )
    assert_rows(memberships_df.groupBy("size").count(), [(4, 4), (2, 596)])
    reached_df = expand_frontier(
        salt_memberships(memberships_df),
        large.range(3, 5).selectExpr("id AS member", "id AS seed"),
    )
    assert count_shuffled_rows(reached_df, "clique") < 30
    assert_rows(
        reached_df.select("member", "seed"),
        [(0, 3), (1, 3), (2, 3), (3, 3), (4, 4), (5, 4)],
    )
