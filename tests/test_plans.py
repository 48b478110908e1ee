"""Physical plans: filters reach the scan, only needed columns are read, no Python in rankings."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from staylens.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_couples_ranking_plan(spark, folder):
    plan = plan_text(reports.couples_top_hotels(spark, folder))
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(srch_adults_cnt,2)" in plan
    assert "ReadSchema: struct<srch_adults_cnt:int,hotel_continent:int,hotel_country:int,hotel_market:int>" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_families_ranking_pushes_both_predicates(spark, folder):
    plan = plan_text(reports.families_unbooked_top10_hotels(spark, folder))
    assert "Not(EqualTo(is_booking,1))" in plan and "GreaterThan(srch_children_cnt,0)" in plan


def test_domestic_ranking_reads_four_columns(spark, folder):
    plan = plan_text(reports.domestic_top_country(spark, folder))
    assert "ReadSchema: struct<user_location_country:int,is_booking:int,hotel_country:int>" in plan


@pytest.mark.parametrize(
    "report",
    [reports.segment_top_hotels_one_pass, reports.hotel_segment_counts, reports.log_repeat_summary],
)
def test_single_scan(spark, folder, report):
    plan = plan_text(report(spark, folder))
    assert plan.count("Scan parquet") == 2  # the tree line and its detail section
    assert not any(node in plan for node in PYTHON_NODES)


def test_per_group_ranking_limits_before_shuffle(spark, folder):
    plan = plan_text(reports.couples_top_hotels_per_country(spark, folder))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "report",
    [reports.couples_top_hotels, reports.domestic_top_country, reports.hotel_segment_counts, reports.log_repeat_summary],
)
def test_partial_aggregation_before_shuffle(spark, folder, report):
    plan = plan_text(report(spark, folder))
    tree = plan.split("\n\n")[0]
    lines = [line.strip(" :+-") for line in tree.splitlines()]
    exchange = max(i for i, line in enumerate(lines) if line.startswith("Exchange"))
    assert lines[exchange + 1].startswith("HashAggregate")
    assert "partial_count" in plan
