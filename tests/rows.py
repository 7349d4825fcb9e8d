"""Build small inventory frames from partial rows (unnamed columns are NULL)."""

from __future__ import annotations

import datetime as dt

from seatwise.schema import CURRENT_COLUMNS, CURRENT_SCHEMA, PRIOR_DAY_COLUMNS, PRIOR_DAY_SCHEMA


def full(row: dict, columns) -> dict:
    return {c: row.get(c) for c in columns}


def current_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(full(r, CURRENT_COLUMNS).values()) for r in rows],
                                 CURRENT_SCHEMA)


def prior_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(full(r, PRIOR_DAY_COLUMNS).values()) for r in rows],
                                 PRIOR_DAY_SCHEMA)


D = dt.date

# The two base rows every edge case starts from (values invented for the tests).
ROW_A = {"bod_dt": D(2024, 3, 1), "key": "20240310:0101:AAA:BBB:Y", "bkg_cls_cd": "Y",
         "sub_cls_cd": "1", "flt_date": D(2024, 3, 10), "route": "RA", "num_of_sub_reved": 10}
ROW_B = {"bod_dt": D(2024, 3, 1), "key": "20240310:0101:AAA:BBB:Y", "bkg_cls_cd": "Y",
         "sub_cls_cd": "1", "flt_date": D(2024, 3, 11), "route": "RB", "num_of_sub_reved": 20}


def with_(row: dict, **changes) -> dict:
    out = dict(row)
    out.update(changes)
    return out
