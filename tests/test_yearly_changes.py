"""Renumbered flights, hidden demand and load changes against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from seatwise import folder_queries as fq
from seatwise.plans.demand import hidden_demand, poisson_mean
from seatwise.plans.pace import pace_breaks, periods
from seatwise.plans.partners import renumbered_flights
from seatwise.sources.tables import inventory_tables, parquet_table
from tests.rows import ROW_A, ROW_B, current_df, prior_df, with_


def flight_times(rows, time):
    times = defaultdict(set)
    for r in rows:
        fields = (r["key"] or "").split(":")[:4]
        try:
            day = dt.datetime.strptime(fields[0], "%Y%m%d").date() if re.fullmatch("[0-9]{8}", fields[0]) else None
        except ValueError:
            day = None
        if day and len(fields) == 4 and all(fields):
            at = re.fullmatch("([0-9]{2}):?([0-9]{2})|([0-9]):([0-9]{2})", r[time] or "")
            hour, minute = (int(x) for x in at.groups() if x) if at else (24, 0)
            times[day, *fields[2:], fields[1]] |= {60 * hour + minute} if hour < 24 and minute < 60 else set()
    return times


def brute_renumbered(current, prior_day):
    new, gone = flight_times(current, "std"), flight_times(prior_day, "std_ly_day")
    pairs = sorted((abs(min(new[n]) - min(gone[g])), g[3], n[3], g, n) for g in gone.keys() - new.keys() if gone[g]
                   for n in new.keys() - gone.keys() if new[n] and n[:3] == g[:3])
    used, out = set(), set()
    for _, _, _, g, n in pairs:
        if not {("g", g), ("n", n)} & used:
            used |= {("g", g), ("n", n)}
            a, b = min(new[n]), min(gone[g])
            out.add((*n[:3], n[3], g[3], f"{a // 60:02}{a % 60:02}", f"{b // 60:02}{b % 60:02}", a - b))
    return out


@pytest.mark.parametrize("sample", ["small_folder", "odd_folder"])
def test_renumbered_flights_match_a_search_over_all_pairs(spark, request, sample):
    current, prior_day = inventory_tables(spark, request.getfixturevalue(sample))
    found = [tuple(r) for r in renumbered_flights(current, prior_day).collect()]
    expected = brute_renumbered(current.select("key", "std").collect(), prior_day.select("key", "std_ly_day").collect())
    assert len(found) == len(expected) and set(found) == expected


def test_nearest_times_are_paired_first(spark):
    new = [with_(ROW_A, key=f"20240310:{n}:AAA:BBB:Y", std=t) for n, t in (("0001", "0900"), ("0002", "10:00"), ("0003", None), ("0004", "9:00"))]
    gone = [with_(ROW_B, key=f"20240310:{n}:AAA:BBB:Y", std_ly_day=t) for n, t in (("0011", "0950"), ("0012", "0910"), ("0013", "2500"))]
    found = {(r["ope_flt_no"], r["ope_flt_no_ly_day"], r["minutes_later"]) for r in
             renumbered_flights(current_df(spark, new), prior_df(spark, gone)).collect()}
    assert found == {("0001", "0012", -10), ("0002", "0011", 10)}


def log_likelihood(mean, known, limits):
    tail = sum(times * math.log(1 - sum(math.exp(-mean) * mean**k / math.factorial(k) for k in range(limit))) for limit, times in limits)
    return sum(x * math.log(mean) - mean for x in known) + tail


@pytest.mark.parametrize("known, limits", [([2, 3, 5], [(4, 3), (6, 1)]), ([0], [(1, 5)]), ([7] * 9, [(9, 1)])])
def test_the_estimated_mean_is_the_likeliest(known, limits):
    n = len(known) + sum(times for _, times in limits)
    mean = poisson_mean(sum(known), n, limits)
    best = log_likelihood(mean, known, limits)
    assert all(best >= log_likelihood(mean * other, known, limits) for other in (0.9, 0.999, 1.001, 1.1))


def test_hidden_demand_counts_observations_once(spark):
    def row(day, reved, limit, flag="Y"):
        return with_(ROW_A, key=f"202403{day}:0001:AAA:BBB:Y", num_of_sub_reved=reved, max=limit, snap_shot_flg=flag)

    rows = [row(10, 4, 4), row(10, 4, 4), row(11, 2, 9), row(12, 3, None), row(13, -1, 5), row(14, 5, 9, "N")]
    found = hidden_demand(current_df(spark, rows)).collect()
    assert len(found) == 1 and found[0]["snapshots"] == 2 and found[0]["at_limit"] == 1 and found[0]["mean_reved"] == 3
    assert found[0]["mean_demand"] == pytest.approx(poisson_mean(2, 2, [(4, 1)])) and found[0]["mean_demand"] > 3
    assert hidden_demand(current_df(spark, rows[:1])).first()["mean_demand"] is None
    assert hidden_demand(current_df(spark, [row(11, 0, 9)])).first()["mean_demand"] == 0


@pytest.mark.parametrize("sample", ["small_folder", "odd_folder"])
def test_load_changes_match_plain_sets(spark, request, sample):
    folder = request.getfixturevalue(sample)
    new = fq.yoy_combine(spark, folder)
    columns = new.columns
    sides = [defaultdict(set), defaultdict(set)]
    for side, tables in zip(sides, ([parquet_table(spark, folder, t) for t in ("inventory_yoy", "inventory_yoy_recent")], [new])):
        for r in (r for t in tables for r in t.select(*columns).collect()):
            side[r["bod_dt"], r["key"], r["bkg_cls_cd"], r["sub_cls_cd"]].add(tuple(r))
    held, fresh = sides
    dates, expected = {k[0] for k in held} & {k[0] for k in fresh}, {}
    for k in {k for k in held.keys() | fresh.keys() if k[0] in dates and held.get(k) != fresh.get(k)}:
        a, b = held.get(k, set()), fresh.get(k, set())
        names = [c for i, c in enumerate(columns) if {r[i] for r in a} != {r[i] for r in b}] if a and b else None
        expected[k] = ("added" if not a else "removed" if not b else "changed", len(a), len(b), names)
    found = fq.yoy_load_changes(spark, folder).collect()
    assert len(found) == len(expected) and {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected


def cuts(n, least):
    """All ways to cut n values into periods of at least ``least``, by their starts."""
    yield [0]
    for first in range(least, n - least + 1):
        yield from ([0, *(first + x for x in rest)] for rest in cuts(n - first, least))


def test_periods_are_the_cheapest_cut():
    draw = random.Random(4)
    for _ in range(150):
        n, least = draw.randrange(1, 13), 3
        values = [draw.randrange(3) + 4 * (i > n // 2) * draw.randrange(2) for i in range(n)]
        v = Fraction(sum((a - b)**2 for a, b in zip(values, values[1:])), 2 * max(1, n - 1))

        def cost(starts):
            spread = Fraction(0)
            for a, b in zip(starts, [*starts[1:], n]):
                part = values[a:b]
                spread += sum(x * x for x in part) - Fraction(sum(part)**2, len(part))
            return round(float(spread) + len(starts) * 2 * float(v) * math.log(n), 9), len(starts), starts

        expected = min(cuts(n, least), key=cost) if n >= 2 * least else [0]
        assert periods(np.array(values, float), least) == expected == periods(np.array(values, float) + 1000, least)


def test_a_planted_break_is_found_and_a_steady_route_has_none(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    # Made-up series: one route gains 50 reservations from the 26th date on.
    rows = [(route, "B", day, 10 + i % 3 + 50 * (route == "A" and i >= 25), 10) for route in ("A", None) for i, day in enumerate(days)]
    table = spark.createDataFrame([*rows, ("A", "B", None, 1, 1), ("A", "B", days[0], None, 1)],
                                  "dep_ap string, arr_ap string, bod_dt date, num_of_sub_reved int, num_of_sub_reved_ly_day int")
    found = {(r["dep_ap"], r["first_bod_dt"], r["last_bod_dt"], r["snapshots"]) for r in pace_breaks(table).collect()}
    assert found == {("A", days[0], days[24], 25), ("A", days[25], days[39], 15), (None, days[0], days[39], 40)}


def test_many_flights_of_a_route_are_paired_like_a_search_over_all_pairs(spark):
    draw = random.Random(6)

    def flights(row, numbers, time):
        return [with_(row, key=f"202403{draw.choice([10, 11])}:{n:04}:AAA:{draw.choice(['BBB', 'CCC'])}:Y", **{time: f"{draw.randrange(24):02}{draw.choice([0, 30]):02}"})
                for n in numbers]

    new, gone = flights(ROW_A, range(60), "std"), flights(ROW_B, range(50, 110), "std_ly_day")
    found = [tuple(r) for r in renumbered_flights(current_df(spark, new), prior_df(spark, gone)).collect()]
    assert len(found) > 20 and len(found) == len(set(found)) and set(found) == brute_renumbered(new, gone)
