"""Tests that key conflict detection keeps task sizes bounded."""

import re

from tests.compare import assert_same
from tests.volumes import generate_lines
from tillstar.quality.lines import key_conflicts


def test_partitions_scale_with_input_and_no_stage_both_aggregates_and_sorts(
    spark, capsys
):
    key_conflicts(generate_lines(spark, 200_000_000, cd_order="id")).explain()
    plan = capsys.readouterr().out
    assert not any(
        "Sort" in stage and "HashAggregate" in stage for stage in plan.split("Exchange")
    )
    assert re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)[:2] == ["500", "500"]


def test_merges_partial_aggregates_for_key_with_many_values(spark):
    lines = generate_lines(spark, 1000, cd_customer="999 - id % 400")
    assert_same(key_conflicts(lines), [("order_customer", "A1", 400, 1000, "800", 3)])
