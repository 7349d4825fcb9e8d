"""Column layout of the seat-inventory tables and of the year-over-year table.

Three periods are carried side by side: this year (no suffix), the same
calendar date last year (``_ly_dt``) and the same weekday last year
(``_ly_day``).  The current table holds the first two periods, the prior-day
table the third.  The year-over-year table is written by position, so the
order of ``YOY_COLUMNS`` is part of its interface.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The four columns two inventory rows must agree on to be merged.
MATCH_KEY = ("key", "bod_dt", "bkg_cls_cd", "sub_cls_cd")

# Fields 2 to 5 of the colon-delimited flight key, by output name.
KEY_PARTS = (("ope_flt_no", 2), ("dep_ap", 3), ("arr_ap", 4), ("cmp_cls", 5))
KEY_DELIMITER = ":"

STRING = T.StringType()
DATE = T.DateType()
INT = T.IntegerType()
BIGINT = T.LongType()

# The 34 columns read from the current table, in stored order.
CURRENT_FIELDS = (
    ("key", STRING), ("bod_dt", DATE), ("bkg_cls_cd", STRING), ("sub_cls_cd", STRING),
    ("flt_date", DATE), ("route", STRING),
    ("act_seat", INT), ("phy_seat", INT), ("sales_seat", INT),
    ("act_seat_ly_dt", INT), ("phy_seat_ly_dt", INT), ("sales_seat_ly_dt", INT),
    ("seat_km", BIGINT), ("seat_km_ly_dt", BIGINT),
    ("num_of_sub_reved", INT), ("num_of_sub_reved_ly_dt", INT),
    ("ope_carr_cd", STRING), ("mkt_carr_cd", STRING), ("mkt_flt_no", STRING),
    ("std", STRING), ("std_ly_dt", STRING), ("sta", STRING), ("sta_ly_dt", STRING),
    ("eqp_cd", STRING), ("eqp_cd_ly_dt", STRING),
    ("max", INT), ("max_ly_dt", INT), ("nop", INT), ("nop_ly_dt", INT),
    ("mng_res_cnt", INT), ("mng_res_cnt_ly_dt", INT),
    ("snap_shot_flg", STRING), ("sect_cd", STRING), ("route_cd", STRING),
)

# The 17 columns read from the prior-day table, in stored order.  Its
# ``num_of_sub_reved`` is last year's value despite carrying no suffix.
PRIOR_DAY_FIELDS = (
    ("key", STRING), ("bod_dt", DATE), ("bkg_cls_cd", STRING), ("sub_cls_cd", STRING),
    ("flt_date", DATE), ("route", STRING),
    ("act_seat_ly_day", INT), ("phy_seat_ly_day", INT), ("sales_seat_ly_day", INT),
    ("seat_km_ly_day", BIGINT), ("num_of_sub_reved", INT),
    ("std_ly_day", STRING), ("sta_ly_day", STRING), ("eqp_cd_ly_day", STRING),
    ("max_ly_day", INT), ("nop_ly_day", INT), ("mng_res_cnt_ly_day", INT),
)

# The one rename applied to the prior-day side before merging.
PRIOR_DAY_RENAMES = {"num_of_sub_reved": "num_of_sub_reved_ly_day"}

# The 49 columns of the year-over-year table, in insert order.
YOY_FIELDS = (
    ("key", STRING), ("flt_date", DATE), ("ope_flt_no", STRING), ("route", STRING),
    ("cmp_cls", STRING), ("dep_ap", STRING), ("arr_ap", STRING),
    ("act_seat", INT), ("phy_seat", INT), ("sales_seat", INT),
    ("act_seat_ly_dt", INT), ("phy_seat_ly_dt", INT), ("sales_seat_ly_dt", INT),
    ("act_seat_ly_day", INT), ("phy_seat_ly_day", INT), ("sales_seat_ly_day", INT),
    ("seat_km", BIGINT), ("seat_km_ly_dt", BIGINT), ("seat_km_ly_day", BIGINT),
    ("bkg_cls_cd", STRING), ("sub_cls_cd", STRING),
    ("num_of_sub_reved", INT), ("num_of_sub_reved_ly_dt", INT), ("num_of_sub_reved_ly_day", INT),
    ("bod_dt", DATE), ("ope_carr_cd", STRING), ("mkt_carr_cd", STRING), ("mkt_flt_no", STRING),
    ("std", STRING), ("std_ly_dt", STRING), ("std_ly_day", STRING),
    ("sta", STRING), ("sta_ly_dt", STRING), ("sta_ly_day", STRING),
    ("eqp_cd", STRING), ("eqp_cd_ly_dt", STRING), ("eqp_cd_ly_day", STRING),
    ("max", INT), ("max_ly_dt", INT), ("max_ly_day", INT),
    ("nop", INT), ("nop_ly_dt", INT), ("nop_ly_day", INT),
    ("mng_res_cnt", INT), ("mng_res_cnt_ly_dt", INT), ("mng_res_cnt_ly_day", INT),
    ("snap_shot_flg", STRING), ("sect_cd", STRING), ("route_cd", STRING),
)

CURRENT_COLUMNS = tuple(name for name, _ in CURRENT_FIELDS)
PRIOR_DAY_COLUMNS = tuple(name for name, _ in PRIOR_DAY_FIELDS)
YOY_COLUMNS = tuple(name for name, _ in YOY_FIELDS)
PRIOR_DAY_YOY_COLUMNS = tuple(PRIOR_DAY_RENAMES.get(c, c) for c in PRIOR_DAY_COLUMNS)

# The 11 same-day-last-year measures the prior-day side contributes, under
# their year-over-year names.
PRIOR_DAY_MEASURES = tuple(c for c in PRIOR_DAY_YOY_COLUMNS[6:])


def struct(fields) -> T.StructType:
    """A nullable ``StructType`` from ``(name, type)`` pairs."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CURRENT_SCHEMA = struct(CURRENT_FIELDS)
PRIOR_DAY_SCHEMA = struct(PRIOR_DAY_FIELDS)
YOY_SCHEMA = struct(YOY_FIELDS)

JOB_CONFIG_FIELDS = (
    ("job_name", STRING), ("ouput_schema", STRING), ("input_tbl1", STRING),
    ("input_tbl2", STRING), ("target_table", STRING), ("log_prefix", STRING),
)
JOB_CONFIG_SCHEMA = struct(JOB_CONFIG_FIELDS)
