"""Quality checks and reconciliation counts against brute-force statements."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings

from seatwise.plans import combine, quality, reports
from tests import brute
from tests.rows import current_df, prior_df
from tests.test_merge_property import current_rows, prior_rows

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(a=current_rows, b=prior_rows)
def test_fanout_keys(spark, a, b):
    out = quality.yoy_fanout_keys(current_df(spark, a), prior_df(spark, b))
    assert {tuple(r) for r in out.collect()} == brute.fanout_keys(a, b)


@SETTINGS
@given(a=current_rows)
def test_conflicting_resends(spark, a):
    out = quality.conflicting_resends(current_df(spark, a))
    assert {tuple(r) for r in out.collect()} == brute.conflicting_resends(a)


@SETTINGS
@given(a=current_rows, b=prior_rows)
def test_disagreements(spark, a, b):
    cur, prior = current_df(spark, a), prior_df(spark, b)
    dates = quality.flight_date_disagreements(cur, prior)
    assert {tuple(r) for r in dates.collect()} == brute.value_disagreements(a, b, "flt_date")
    routes = quality.route_disagreements(cur, prior)
    expected = {t + (t[-1] if t[-1] is not None else t[-2],)
                for t in brute.value_disagreements(a, b, "route")}
    assert {tuple(r) for r in routes.collect()} == expected


@SETTINGS
@given(a=current_rows, b=prior_rows)
def test_match_counts(spark, a, b):
    [r] = combine.yoy_match_counts(current_df(spark, a), prior_df(spark, b)).collect()
    assert tuple(r) == brute.match_counts(a, b)


@SETTINGS
@given(a=current_rows)
def test_latest_snapshot(spark, a):
    out = reports.latest_snapshot(current_df(spark, a))
    assert {tuple(r) for r in out.collect()} == brute.latest_snapshot(a)
