"""The Spark merge equals the brute-force statement on random small tables."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seatwise.plans.combine import yoy_combine, yoy_merge_all_pairs
from tests.brute import combine as brute_combine
from tests.brute import merge_all_pairs as brute_pairs
from tests.rows import D, current_df, prior_df

# Small value domains with NULLs and empty strings, so keys collide often.
keys = st.sampled_from([None, "20240310:0101:AAA:BBB:Y", "20240310:0102", "", "a:b:c:d:e:f"])
dates = st.sampled_from([None, D(2024, 3, 1), D(2024, 3, 2)])
classes = st.sampled_from([None, "Y", "y"])
subs = st.sampled_from([None, "1", "2"])
routes = st.sampled_from([None, "", "RA", "RB"])
counts = st.sampled_from([None, 1, 2])

current_rows = st.lists(st.fixed_dictionaries({
    "key": keys, "bod_dt": dates, "bkg_cls_cd": classes, "sub_cls_cd": subs,
    "flt_date": dates, "route": routes, "num_of_sub_reved": counts, "act_seat": counts,
}), max_size=6)
prior_rows = st.lists(st.fixed_dictionaries({
    "key": keys, "bod_dt": dates, "bkg_cls_cd": classes, "sub_cls_cd": subs,
    "flt_date": dates, "route": routes, "num_of_sub_reved": counts, "act_seat_ly_day": counts,
}), max_size=6)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=current_rows, b=prior_rows)
def test_combine_equals_brute_force(spark, a, b):
    out = yoy_combine(current_df(spark, a), prior_df(spark, b))
    assert {tuple(r) for r in out.collect()} == brute_combine(a, b)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=current_rows, b=prior_rows)
def test_all_pairs_equal_brute_force_as_multisets(spark, a, b):
    out = yoy_merge_all_pairs(current_df(spark, a), prior_df(spark, b))
    assert collections.Counter(tuple(r) for r in out.collect()) == collections.Counter(
        brute_pairs(a, b))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=current_rows, b=prior_rows)
def test_three_branch_union_equals_single_join(spark, a, b):
    from seatwise.operators.relational import cte_select_star, union_distinct
    from seatwise.plans.combine import yoy_current_only, yoy_matched_only, yoy_prior_only
    cur, prior = current_df(spark, a), prior_df(spark, b)
    branches = union_distinct(yoy_matched_only(cur, prior), yoy_current_only(cur, prior),
                              yoy_prior_only(cur, prior))
    single = cte_select_star(yoy_combine(cur, prior), "contents")
    assert collections.Counter(tuple(r) for r in branches.collect()) == collections.Counter(
        tuple(r) for r in single.collect())
