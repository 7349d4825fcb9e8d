"""The results of the year-over-year plans restated in plain SQL.

Written for DuckDB over the inventory tables registered as views under their
own names.  The merge is stated differently from the DataFrame plan (an
inner join plus two NOT EXISTS branches, unioned by name), so a shared
mistake is unlikely.  The test suite runs both and compares the results.
"""

from __future__ import annotations

from seatwise.schema import YOY_COLUMNS

_ON = ("a.key = b.key AND a.bod_dt = b.bod_dt AND a.bkg_cls_cd = b.bkg_cls_cd "
       "AND a.sub_cls_cd = b.sub_cls_cd")

_KEY_PARTS = {"ope_flt_no": 2, "dep_ap": 3, "arr_ap": 4, "cmp_cls": 5}

# The 49 year-over-year columns over a relation ``m`` holding the 45 merged
# columns, with the key fields decoded.
YOY_SELECT_LIST = ", ".join(
    f"split_part(key, ':', {_KEY_PARTS[c]}) AS {c}" if c in _KEY_PARTS else c
    for c in YOY_COLUMNS
)

# Side inputs shared by the statements below: B under its year-over-year
# names, the matched pairs and the unmatched rows of each side.
MERGE_BRANCHES = f"""
b AS (
    SELECT * EXCLUDE (num_of_sub_reved), num_of_sub_reved AS num_of_sub_reved_ly_day
    FROM inventory_prior_day
),
matched AS (
    SELECT a.* EXCLUDE (route), coalesce(b.route, a.route) AS route,
           b.* EXCLUDE (key, bod_dt, bkg_cls_cd, sub_cls_cd, flt_date, route),
           1 AS side_code, b.route AS b_route, a.route AS a_route
    FROM inventory_current a JOIN b ON {_ON}
),
current_only AS (
    SELECT a.*, 2 AS side_code, NULL AS b_route, a.route AS a_route
    FROM inventory_current a
    WHERE NOT EXISTS (SELECT 1 FROM b WHERE {_ON})
),
prior_only AS (
    SELECT b.*, 3 AS side_code, b.route AS b_route, NULL AS a_route
    FROM b
    WHERE NOT EXISTS (SELECT 1 FROM inventory_current a WHERE {_ON})
),
merged AS (
    SELECT * FROM matched
    UNION ALL BY NAME SELECT * FROM current_only
    UNION ALL BY NAME SELECT * FROM prior_only
)"""

YOY_COMBINE_SQL = f"""
WITH {MERGE_BRANCHES}
SELECT DISTINCT {YOY_SELECT_LIST} FROM merged
"""

YOY_MERGE_ALL_PAIRS_SQL = f"""
WITH {MERGE_BRANCHES}
SELECT {YOY_SELECT_LIST} FROM merged
"""

YOY_MATCHED_ONLY_SQL = f"""
WITH {MERGE_BRANCHES}
SELECT DISTINCT {YOY_SELECT_LIST} FROM merged WHERE side_code = 1
"""

YOY_CURRENT_ONLY_SQL = f"""
WITH {MERGE_BRANCHES}
SELECT DISTINCT {YOY_SELECT_LIST} FROM merged WHERE side_code = 2
"""

YOY_PRIOR_ONLY_SQL = f"""
WITH {MERGE_BRANCHES}
SELECT DISTINCT {YOY_SELECT_LIST} FROM merged WHERE side_code = 3
"""

_COMPLETE = ("key IS NOT NULL AND bod_dt IS NOT NULL AND bkg_cls_cd IS NOT NULL "
             "AND sub_cls_cd IS NOT NULL")

# The year-over-year rows, as a relation ``c``.
_COMBINED = f"{MERGE_BRANCHES},\nc AS (SELECT DISTINCT {YOY_SELECT_LIST} FROM merged)"

YOY_COMBINE_WINDOW_SQL = f"""
WITH {_COMBINED}
SELECT * FROM c WHERE bod_dt BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
"""

SHUTTLE_ROUTE_YOY_SQL = f"""
WITH {_COMBINED}
SELECT * FROM c WHERE dep_ap = 'QHB' AND arr_ap = 'QXS'
"""

YOY_MATCH_COUNTS_SQL = f"""
WITH {MERGE_BRANCHES}
SELECT (SELECT count(*) FROM matched) AS matched_pairs,
       (SELECT count(*) FROM current_only) AS current_only_rows,
       (SELECT count(*) FROM prior_only) AS prior_only_rows,
       (SELECT count(*) FROM merged) AS merged_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {YOY_SELECT_LIST} FROM merged)) AS output_rows
"""

# Per distinct output row: whether some pair was matched, some pair had a
# current side, and the first route source that applies.
_PER_OUTPUT_ROW = f"""{MERGE_BRANCHES},
flagged AS (
    SELECT {YOY_SELECT_LIST},
           side_code = 1 AS is_matched,
           side_code IN (1, 2) AS has_current,
           CASE WHEN side_code IN (1, 3) AND b_route IS NOT NULL THEN 1
                WHEN side_code IN (1, 2) AND a_route IS NOT NULL THEN 2
                ELSE 3 END AS source_rank
    FROM merged
),
per_row AS (
    SELECT * EXCLUDE (is_matched, has_current, source_rank),
           bool_or(is_matched) AS is_matched, bool_or(has_current) AS has_current,
           min(source_rank) AS source_rank
    FROM flagged GROUP BY ALL
)"""

ROUTE_SOURCE_COUNTS_SQL = f"""
WITH {_PER_OUTPUT_ROW},
sources AS (SELECT * FROM (VALUES (1, 'prior'), (2, 'current'), (3, 'none')) s(source_rank, source))
SELECT s.source, count(p.source_rank) AS rows
FROM sources s LEFT JOIN per_row p ON p.source_rank = s.source_rank
GROUP BY s.source
"""

YOY_ROWS_PER_FLIGHT_DATE_SQL = f"""
WITH {_PER_OUTPUT_ROW}
SELECT flt_date,
       count(*) FILTER (WHERE is_matched) AS matched_rows,
       count(*) FILTER (WHERE NOT is_matched AND has_current) AS current_only_rows,
       count(*) FILTER (WHERE NOT is_matched AND NOT has_current) AS prior_only_rows,
       count(*) AS total_rows
FROM per_row GROUP BY flt_date
"""

_SUB_REVED_SUMS = ("CAST(sum(num_of_sub_reved) AS BIGINT) AS sub_reved, "
                   "CAST(sum(num_of_sub_reved_ly_dt) AS BIGINT) AS sub_reved_ly_dt, "
                   "CAST(sum(num_of_sub_reved_ly_day) AS BIGINT) AS sub_reved_ly_day")

YOY_FLIGHT_TOTALS_SQL = f"""
WITH {_COMBINED}
SELECT key, bod_dt, {_SUB_REVED_SUMS}, count(*) AS classes FROM c GROUP BY key, bod_dt
"""

YOY_CLASS_TOTALS_SQL = f"""
WITH {_COMBINED}
SELECT bkg_cls_cd, bod_dt, {_SUB_REVED_SUMS} FROM c GROUP BY bkg_cls_cd, bod_dt
"""

YOY_ROUTE_SEAT_KM_SQL = f"""
WITH {_COMBINED}
SELECT route, flt_date,
       CAST(sum(seat_km) AS BIGINT) AS seat_km, CAST(sum(seat_km_ly_dt) AS BIGINT) AS seat_km_ly_dt,
       CAST(sum(seat_km_ly_day) AS BIGINT) AS seat_km_ly_day,
       CAST(sum(sales_seat) AS BIGINT) AS sales_seat,
       CAST(sum(sales_seat_ly_dt) AS BIGINT) AS sales_seat_ly_dt,
       CAST(sum(sales_seat_ly_day) AS BIGINT) AS sales_seat_ly_day
FROM c GROUP BY route, flt_date
"""

YOY_LOAD_FACTOR_BY_ROUTE_SQL = f"""
WITH {_COMBINED}, s AS (
    SELECT route, flt_date, key, bod_dt, sum(num_of_sub_reved) AS r, sum(num_of_sub_reved_ly_dt) AS r_dt,
           sum(num_of_sub_reved_ly_day) AS r_day, max(sales_seat) AS s, max(sales_seat_ly_dt) AS s_dt,
           max(sales_seat_ly_day) AS s_day
    FROM c GROUP BY route, flt_date, key, bod_dt),
t AS (SELECT route, flt_date, CAST(sum(r) AS BIGINT) AS r, CAST(sum(r_dt) AS BIGINT) AS r_dt,
             CAST(sum(r_day) AS BIGINT) AS r_day, CAST(sum(s) AS BIGINT) AS s, CAST(sum(s_dt) AS BIGINT) AS s_dt,
             CAST(sum(s_day) AS BIGINT) AS s_day
      FROM s GROUP BY route, flt_date)
SELECT route, flt_date, r AS sub_reved, r_dt AS sub_reved_ly_dt, r_day AS sub_reved_ly_day, s AS seats,
       s_dt AS seats_ly_dt, s_day AS seats_ly_day, r / nullif(s, 0) AS load_factor,
       r_dt / nullif(s_dt, 0) AS load_factor_ly_dt, r_day / nullif(s_day, 0) AS load_factor_ly_day
FROM t
"""

YOY_SCHEDULE_CHANGES_SQL = f"""
WITH {_COMBINED}, t AS (
    SELECT flt_date, ope_flt_no, dep_ap, arr_ap, bod_dt, unnest(['std', 'sta', 'eqp_cd']) AS item,
           unnest([std_ly_day, sta_ly_day, eqp_cd_ly_day]) AS a, unnest([std, sta, eqp_cd]) AS b FROM c),
n AS (SELECT * REPLACE (
          CASE WHEN item <> 'eqp_cd' AND regexp_full_match(a, '[0-9]{{1,2}}:[0-9]{{2}}')
               THEN lpad(replace(a, ':', ''), 4, '0') ELSE a END AS a,
          CASE WHEN item <> 'eqp_cd' AND regexp_full_match(b, '[0-9]{{1,2}}:[0-9]{{2}}')
               THEN lpad(replace(b, ':', ''), 4, '0') ELSE b END AS b) FROM t)
SELECT flt_date, ope_flt_no, dep_ap, arr_ap, item, a AS last_year, b AS this_year,
       min(bod_dt) AS first_bod_dt, max(bod_dt) AS last_bod_dt
FROM n WHERE a <> b GROUP BY ALL
"""

YOY_AIRPORT_PAIR_TOTALS_SQL = f"""
WITH {_COMBINED}
SELECT dep_ap, arr_ap, {_SUB_REVED_SUMS}, count(*) AS rows FROM c GROUP BY dep_ap, arr_ap
"""

CURRENT_DISTINCT_SQL = "SELECT DISTINCT * FROM inventory_current"

PRIOR_DAY_DISTINCT_SQL = "SELECT DISTINCT * FROM inventory_prior_day"

YOY_TARGET_REPEATS_REMOVED_SQL = "SELECT DISTINCT * FROM inventory_yoy"

_DECODED = ", ".join(f"split_part(key, ':', {n}) AS {c}" for c, n in
                     (("ope_flt_no", 2), ("dep_ap", 3), ("arr_ap", 4), ("cmp_cls", 5)))

CURRENT_KEY_DECODED_SQL = f"SELECT *, {_DECODED} FROM inventory_current"

PRIOR_DAY_KEY_DECODED_SQL = f"SELECT *, {_DECODED} FROM inventory_prior_day"

CURRENT_NULL_ROUTE_SQL = "SELECT * FROM inventory_current WHERE route IS NULL"

PRIOR_DAY_RENAMED_SQL = """
SELECT key, bod_dt, bkg_cls_cd, sub_cls_cd, flt_date, route, act_seat_ly_day, phy_seat_ly_day,
       sales_seat_ly_day, seat_km_ly_day, num_of_sub_reved AS num_of_sub_reved_ly_day,
       std_ly_day, sta_ly_day, eqp_cd_ly_day, max_ly_day, nop_ly_day, mng_res_cnt_ly_day
FROM inventory_prior_day
"""

CURRENT_WITH_PRIOR_DAY_SQL = f"""
SELECT a.*, b.act_seat_ly_day, b.phy_seat_ly_day, b.sales_seat_ly_day, b.seat_km_ly_day,
       b.num_of_sub_reved AS num_of_sub_reved_ly_day, b.std_ly_day, b.sta_ly_day, b.eqp_cd_ly_day,
       b.max_ly_day, b.nop_ly_day, b.mng_res_cnt_ly_day
FROM inventory_current a LEFT JOIN inventory_prior_day b ON {_ON}
"""

PRIOR_DAY_WITH_CURRENT_SQL = f"""
SELECT b.key, b.bod_dt, b.bkg_cls_cd, b.sub_cls_cd, b.flt_date, b.route,
       b.num_of_sub_reved AS num_of_sub_reved_ly_day, a.flt_date AS cur_flt_date,
       a.route AS cur_route, a.num_of_sub_reved AS cur_num_of_sub_reved
FROM inventory_prior_day b LEFT JOIN inventory_current a ON {_ON}
"""

# A key is clean when it has five fields, no empty field, no field starting
# or ending with white space, and no lower-case letter in the compartment.
MALFORMED_KEY = (r"key IS NOT NULL AND (len(string_split(key, ':')) <> 5"
                 r" OR regexp_matches(key, '(^|:)(:|$)')"
                 r" OR regexp_matches(key, '(^|:)\s|\s(:|$)')"
                 r" OR regexp_matches(split_part(key, ':', 5), '\p{Ll}'))")

MALFORMED_KEYS_SQL = f"""
SELECT 'inventory_current' AS table_name, key, bod_dt, bkg_cls_cd, sub_cls_cd,
       CAST(len(string_split(key, ':')) AS INTEGER) AS field_count
FROM inventory_current WHERE {MALFORMED_KEY}
UNION ALL
SELECT 'inventory_prior_day', key, bod_dt, bkg_cls_cd, sub_cls_cd,
       CAST(len(string_split(key, ':')) AS INTEGER)
FROM inventory_prior_day WHERE {MALFORMED_KEY}
"""

NULL_MATCH_KEY_ROWS_SQL = """
WITH t AS (
    SELECT 'inventory_current' AS table_name, key, bod_dt, bkg_cls_cd, sub_cls_cd
    FROM inventory_current
    UNION ALL
    SELECT 'inventory_prior_day', key, bod_dt, bkg_cls_cd, sub_cls_cd FROM inventory_prior_day
),
tables AS (SELECT * FROM (VALUES ('inventory_current'), ('inventory_prior_day')) v(table_name)),
per_table AS (
    SELECT tb.table_name,
           count(t.table_name) FILTER (WHERE t.key IS NULL) AS k,
           count(t.table_name) FILTER (WHERE t.bod_dt IS NULL) AS d,
           count(t.table_name) FILTER (WHERE t.bkg_cls_cd IS NULL) AS c,
           count(t.table_name) FILTER (WHERE t.sub_cls_cd IS NULL) AS s,
           count(t.table_name) FILTER (WHERE t.key IS NULL OR t.bod_dt IS NULL
                                       OR t.bkg_cls_cd IS NULL OR t.sub_cls_cd IS NULL) AS anyn
    FROM tables tb LEFT JOIN t ON t.table_name = tb.table_name
    GROUP BY tb.table_name
)
SELECT table_name, 'key' AS column_name, k AS null_rows, anyn AS any_null_rows FROM per_table
UNION ALL SELECT table_name, 'bod_dt', d, anyn FROM per_table
UNION ALL SELECT table_name, 'bkg_cls_cd', c, anyn FROM per_table
UNION ALL SELECT table_name, 'sub_cls_cd', s, anyn FROM per_table
"""

_KEYS4 = "key, bod_dt, bkg_cls_cd, sub_cls_cd"

YOY_FANOUT_KEYS_SQL = f"""
WITH a AS (SELECT {_KEYS4}, count(*) AS n FROM inventory_current WHERE {_COMPLETE} GROUP BY ALL),
ad AS (SELECT {_KEYS4}, count(*) AS n
       FROM (SELECT DISTINCT * FROM inventory_current WHERE {_COMPLETE}) GROUP BY ALL),
b AS (SELECT {_KEYS4}, count(*) AS n FROM inventory_prior_day WHERE {_COMPLETE} GROUP BY ALL),
bd AS (SELECT {_KEYS4}, count(*) AS n
       FROM (SELECT DISTINCT * FROM inventory_prior_day WHERE {_COMPLETE}) GROUP BY ALL),
keys AS (SELECT {_KEYS4} FROM a UNION SELECT {_KEYS4} FROM b)
SELECT k.key, k.bod_dt, k.bkg_cls_cd, k.sub_cls_cd,
       coalesce(a.n, 0) AS current_rows, coalesce(b.n, 0) AS prior_rows,
       coalesce(ad.n, 0) AS current_distinct, coalesce(bd.n, 0) AS prior_distinct,
       coalesce(a.n, 0) * coalesce(b.n, 0) AS pairs
FROM keys k
LEFT JOIN a USING ({_KEYS4}) LEFT JOIN ad USING ({_KEYS4})
LEFT JOIN b USING ({_KEYS4}) LEFT JOIN bd USING ({_KEYS4})
WHERE coalesce(a.n, 0) > 1 OR coalesce(b.n, 0) > 1
"""


def _conflicting_resends_sql(table: str) -> str:
    return f"""
SELECT {_KEYS4},
       CAST(count(DISTINCT num_of_sub_reved)
            + max(CASE WHEN num_of_sub_reved IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS versions,
       min(num_of_sub_reved) AS min_sub_reved, max(num_of_sub_reved) AS max_sub_reved,
       count(*) AS rows
FROM {table} WHERE {_COMPLETE}
GROUP BY {_KEYS4}
HAVING count(DISTINCT num_of_sub_reved)
       + max(CASE WHEN num_of_sub_reved IS NULL THEN 1 ELSE 0 END) > 1
"""


CURRENT_CONFLICTING_RESENDS_SQL = _conflicting_resends_sql("inventory_current")
PRIOR_DAY_CONFLICTING_RESENDS_SQL = _conflicting_resends_sql("inventory_prior_day")

YOY_FLIGHT_DATE_DISAGREEMENTS_SQL = f"""
SELECT DISTINCT a.key, a.bod_dt, a.bkg_cls_cd, a.sub_cls_cd,
       a.flt_date AS current_flt_date, b.flt_date AS prior_flt_date
FROM inventory_current a JOIN inventory_prior_day b ON {_ON}
WHERE a.flt_date IS DISTINCT FROM b.flt_date
"""

ROUTE_DISAGREEMENTS_SQL = f"""
SELECT DISTINCT a.key, a.bod_dt, a.bkg_cls_cd, a.sub_cls_cd, a.route AS current_route,
       b.route AS prior_route, coalesce(b.route, a.route) AS kept_route
FROM inventory_current a JOIN inventory_prior_day b ON {_ON}
WHERE a.route IS DISTINCT FROM b.route
"""

YOY_TARGET_DUPLICATE_GROUPS_SQL = f"""
SELECT {_KEYS4}, copies
FROM (SELECT *, count(*) AS copies FROM inventory_yoy GROUP BY ALL)
WHERE copies > 1
"""

YOY_TARGET_OVERLAP_SQL = f"""
WITH {_COMBINED}
SELECT (SELECT count(*) FROM c) AS new_rows,
       (SELECT count(*) FROM (SELECT * FROM c INTERSECT SELECT * FROM inventory_yoy))
           AS already_present,
       (SELECT count(*) FROM (SELECT bod_dt FROM c WHERE bod_dt IS NOT NULL
                              INTERSECT SELECT bod_dt FROM inventory_yoy)) AS overlapping_dates
"""

CURRENT_LATEST_SNAPSHOT_SQL = """
SELECT DISTINCT key, bkg_cls_cd, sub_cls_cd, bod_dt, flt_date, num_of_sub_reved, snap_shot_flg
FROM inventory_current c
WHERE bod_dt = (SELECT max(d.bod_dt) FROM inventory_current d
                WHERE d.key IS NOT DISTINCT FROM c.key
                  AND d.bkg_cls_cd IS NOT DISTINCT FROM c.bkg_cls_cd
                  AND d.sub_cls_cd IS NOT DISTINCT FROM c.sub_cls_cd)
"""

CONFIG_LOOKUP_SQL = "SELECT * FROM job_config WHERE job_name = 'inv_yoy_combine_d11'"

CURRENT_STREAM_DISTINCT_SQL = """
SELECT key, bod_dt, bkg_cls_cd, sub_cls_cd, flt_date, num_of_sub_reved
FROM (SELECT DISTINCT * FROM inventory_current)
"""

YOY_BOOKING_CURVE_SQL = f"""
WITH {_COMBINED}
SELECT CAST(flt_date - bod_dt AS INTEGER) AS days_before_departure, {_SUB_REVED_SUMS},
       count(*) AS rows
FROM c GROUP BY ALL
"""


def _required_rows() -> str:
    from seatwise.schema import CURRENT_FIELDS, PRIOR_DAY_FIELDS, YOY_FIELDS
    names = {"string": "VARCHAR", "date": "DATE", "int": "INTEGER", "bigint": "BIGINT"}
    rows = []
    for table, fields in (("inventory_current", CURRENT_FIELDS),
                          ("inventory_prior_day", PRIOR_DAY_FIELDS),
                          ("inventory_yoy", YOY_FIELDS)):
        for pos, (col, dtype) in enumerate(fields, 1):
            rows.append(f"('{table}', '{col}', {pos}, '{names[dtype.simpleString()]}')")
    return ",\n    ".join(rows)


# A found type can hold a required type when it is the same, a wider
# integer or decimal, a timestamp for a date, or a string for anything.
INPUT_SCHEMA_CHECK_SQL = f"""
WITH required(table_name, column_name, pos, need) AS (VALUES
    {_required_rows()}
),
found AS (
    SELECT table_name, column_name, ordinal_position AS pos, data_type AS have
    FROM information_schema.columns
    WHERE table_name IN ('inventory_current', 'inventory_prior_day', 'inventory_yoy')
),
matched AS (
    SELECT r.table_name, r.column_name, r.need, f.have
    FROM required r LEFT JOIN found f
      ON f.table_name = r.table_name
     AND (CASE WHEN r.table_name = 'inventory_yoy' THEN f.pos = r.pos
               ELSE lower(f.column_name) = lower(r.column_name) END)
)
SELECT table_name, column_name,
       CASE WHEN have IS NULL THEN 'missing' ELSE 'type' END AS problem
FROM matched
WHERE have IS NULL OR NOT (
    have = need
    OR have = 'VARCHAR'
    OR (need = 'INTEGER' AND (have IN ('BIGINT', 'HUGEINT', 'DOUBLE')
                              OR (have LIKE 'DECIMAL%' AND
                                  TRY_CAST(regexp_extract(have, '\\((\\d+),', 1) AS INTEGER)
                                  - TRY_CAST(regexp_extract(have, ',(\\d+)\\)', 1) AS INTEGER) >= 10)))
    OR (need = 'BIGINT' AND (have = 'HUGEINT'
                             OR (have LIKE 'DECIMAL%' AND
                                 TRY_CAST(regexp_extract(have, '\\((\\d+),', 1) AS INTEGER)
                                 - TRY_CAST(regexp_extract(have, ',(\\d+)\\)', 1) AS INTEGER) >= 19)))
    OR (need = 'DATE' AND have LIKE 'TIMESTAMP%'))
"""

# The start of the key as a date, NULL unless it is one followed by a colon.
_KEY_DATE = ("CASE WHEN regexp_matches(key, '^[0-9]{8}:') "
             "THEN CAST(try_strptime(substr(key, 1, 8), '%Y%m%d') AS DATE) END")

PRIOR_DAY_NEXT_YEAR_SQL = f"""
SELECT DISTINCT strftime({_KEY_DATE} + 364, '%Y%m%d') || substr(key, 9) AS key, bod_dt + 364 AS bod_dt,
       bkg_cls_cd, sub_cls_cd, flt_date + 364 AS flt_date, route, act_seat AS act_seat_ly_day,
       phy_seat AS phy_seat_ly_day, sales_seat AS sales_seat_ly_day, seat_km AS seat_km_ly_day, num_of_sub_reved,
       std AS std_ly_day, sta AS sta_ly_day, eqp_cd AS eqp_cd_ly_day, max AS max_ly_day, nop AS nop_ly_day,
       mng_res_cnt AS mng_res_cnt_ly_day
FROM inventory_yoy
WHERE {_KEY_DATE} IS NOT NULL
  AND NOT (act_seat IS NULL AND phy_seat IS NULL AND sales_seat IS NULL AND seat_km IS NULL
           AND num_of_sub_reved IS NULL AND std IS NULL AND sta IS NULL AND eqp_cd IS NULL
           AND "max" IS NULL AND nop IS NULL AND mng_res_cnt IS NULL)
"""

CURRENT_WITH_NEAREST_PRIOR_DAY_SQL = """
WITH dates AS (SELECT DISTINCT key, bkg_cls_cd, sub_cls_cd, bod_dt FROM inventory_prior_day WHERE bod_dt IS NOT NULL),
dated AS (SELECT a.*, d.bod_dt AS nearest FROM inventory_current a ASOF LEFT JOIN dates d
          ON a.key = d.key AND a.bkg_cls_cd = d.bkg_cls_cd AND a.sub_cls_cd = d.sub_cls_cd AND a.bod_dt >= d.bod_dt)
SELECT a.* EXCLUDE (nearest), b.act_seat_ly_day, b.phy_seat_ly_day, b.sales_seat_ly_day, b.seat_km_ly_day,
       b.num_of_sub_reved AS num_of_sub_reved_ly_day, b.std_ly_day, b.sta_ly_day, b.eqp_cd_ly_day,
       b.max_ly_day, b.nop_ly_day, b.mng_res_cnt_ly_day, b.bod_dt AS bod_dt_ly_day
FROM dated a LEFT JOIN inventory_prior_day b
ON a.key = b.key AND a.bkg_cls_cd = b.bkg_cls_cd AND a.sub_cls_cd = b.sub_cls_cd AND a.nearest = b.bod_dt
"""

_NEXT_YEAR = f"CAST({_KEY_DATE} + INTERVAL 1 YEAR AS DATE)"
_THIS_YEAR = ("act_seat", "phy_seat", "sales_seat", "seat_km", "num_of_sub_reved", "std", "sta", "eqp_cd", "max", "nop", "mng_res_cnt")

YOY_ANNUAL_CYCLE_SQL = f"""
WITH next_prior_day AS ({PRIOR_DAY_NEXT_YEAR_SQL}),
moved AS (
    SELECT DISTINCT strftime({_NEXT_YEAR}, '%Y%m%d') || substr(key, 9) AS key, bod_dt + CAST({_NEXT_YEAR} - {_KEY_DATE} AS INTEGER) AS bod_dt,
           bkg_cls_cd, sub_cls_cd, {", ".join(f'"{c}" AS {c}_ly_dt' for c in _THIS_YEAR)}
    FROM inventory_yoy
    WHERE {_KEY_DATE} IS NOT NULL AND substr(key, 5, 4) <> '0229' AND NOT ({" AND ".join(f'"{c}" IS NULL' for c in _THIS_YEAR)})
),
next_current AS (
    SELECT a.* EXCLUDE ({", ".join(f"{c}_ly_dt" for c in _THIS_YEAR)}), {", ".join(f"b.{c}_ly_dt" for c in _THIS_YEAR)}
    FROM inventory_current a LEFT JOIN moved b ON {_ON}
),
{MERGE_BRANCHES.replace("inventory_current", "next_current").replace("inventory_prior_day", "next_prior_day")}
SELECT DISTINCT {YOY_SELECT_LIST} FROM merged
"""
