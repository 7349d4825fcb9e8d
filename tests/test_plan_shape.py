"""The flagship's physical plan: one join, pruned scans, no Python."""

from __future__ import annotations

import re

from seatwise import folder_queries as fq
from seatwise.operators import relational
from seatwise.plans.combine import yoy_combine
from seatwise.sources.tables import inventory_tables
from tests.rows import D, ROW_A, ROW_B, current_df, prior_df, with_


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_is_one_full_outer_join_over_two_pruned_scans(spark, small_folder):
    plan = physical_plan(fq.yoy_combine(spark, small_folder))
    assert len(re.findall(r"FileScan parquet", plan)) == 2
    assert len(re.findall(r"SortMergeJoin .*FullOuter", plan)) == 1
    assert len(re.findall(r"Join", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_merge_by_date_needs_no_shuffle_besides_those_of_its_inputs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_PART", 20)
    days = [None, *(D(2024, 3, d) for d in range(1, 10))]
    rows = [{"bod_dt": day, "key": f"20240310:{n:04}:AAA:BBB:Y" if n else None} for day in days for n in range(8)]
    current_df(spark, [with_(ROW_A, **r) for r in rows] * 2).write.parquet(f"{tmp_path}/inventory_current.parquet")
    prior_df(spark, [with_(ROW_B, **r) for r in rows[::2]]).write.parquet(f"{tmp_path}/inventory_prior_day.parquet")
    tables = inventory_tables(spark, str(tmp_path))
    merged = yoy_combine(*tables, by_date=True)
    assert len(re.findall(r"(?<!Broadcast)Exchange", physical_plan(merged))) == 2
    plain = yoy_combine(*tables)
    assert merged.exceptAll(plain).isEmpty() and plain.exceptAll(merged).isEmpty()
    # Stored by date as it is, a date has few files, however many tasks wrote.
    fq.yoy_load_partitioned(spark, str(tmp_path), str(tmp_path / "out"))
    dates, files = (len(list((tmp_path / "out").glob(p))) for p in ("bod_dt=*", "bod_dt=*/*.parquet"))
    assert dates <= files <= dates + merged.rdd.getNumPartitions()


def test_merge_sorts_and_compares_counts_as_one_column(spark, small_folder):
    plan = physical_plan(fq.yoy_combine(spark, small_folder))
    steps = re.findall(r"(?:Window|Sort) \[.*", plan)
    assert len(steps) >= 4
    assert not [step for step in steps if re.search(r"\b(act_seat|act_seat_ly_day)#", step)]


def test_window_filters_reach_both_scans(spark, small_folder):
    plan = physical_plan(fq.yoy_combine_window(spark, small_folder))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert len(pushed) == 2
    assert all("GreaterThanOrEqual(bod_dt" in p and "LessThanOrEqual(bod_dt" in p for p in pushed)


def test_load_changes_merge_only_the_dates_that_the_target_holds(spark, small_folder):
    plan = physical_plan(fq.yoy_load_changes(spark, small_folder))
    scans = [p for p in re.findall(r"FileScan parquet.*", plan) if re.search(r"inventory_(current|prior_day)\.parquet", p)]
    assert scans and all(re.search(r"PushedFilters: \[.*\bIn\(bod_dt", p) for p in scans)
