"""A plain-Python statement of the year-over-year merge, for small inputs."""

from __future__ import annotations

from seatwise.schema import CURRENT_COLUMNS, MATCH_KEY, PRIOR_DAY_COLUMNS, YOY_COLUMNS

PARTS = {"ope_flt_no": 2, "dep_ap": 3, "arr_ap": 4, "cmp_cls": 5}


def field(key, n):
    if key is None:
        return None
    fields = key.split(":")
    return fields[n - 1] if n <= len(fields) else ""


def matches(a: dict, b: dict) -> bool:
    return all(a.get(k) is not None and b.get(k) is not None and a[k] == b[k] for k in MATCH_KEY)


def output_row(a: dict | None, b: dict | None) -> tuple:
    a = {c: a.get(c) for c in CURRENT_COLUMNS} if a is not None else None
    b = {c: b.get(c) for c in PRIOR_DAY_COLUMNS} if b is not None else None
    row = {}
    side = a if a is not None else b
    for k in MATCH_KEY:
        row[k] = side[k]
    row["flt_date"] = a["flt_date"] if a is not None else b["flt_date"]
    b_route = b["route"] if b is not None else None
    a_route = a["route"] if a is not None else None
    row["route"] = b_route if b_route is not None else a_route
    for c in CURRENT_COLUMNS:
        if c not in row:
            row[c] = a[c] if a is not None else None
    for c in PRIOR_DAY_COLUMNS[6:]:
        name = "num_of_sub_reved_ly_day" if c == "num_of_sub_reved" else c
        row[name] = b[c] if b is not None else None
    for name, n in PARTS.items():
        row[name] = field(row["key"], n)
    return tuple(row[c] for c in YOY_COLUMNS)


def merge_all_pairs(current: list[dict], prior: list[dict]) -> list[tuple]:
    out = []
    for a in current:
        partners = [b for b in prior if matches(a, b)]
        out += [output_row(a, b) for b in partners] or [output_row(a, None)]
    for b in prior:
        if not any(matches(a, b) for a in current):
            out.append(output_row(None, b))
    return out


def combine(current: list[dict], prior: list[dict]) -> set[tuple]:
    return set(merge_all_pairs(current, prior))


def complete(row: dict) -> bool:
    return all(row.get(k) is not None for k in MATCH_KEY)


def key_of(row: dict) -> tuple:
    return tuple(row.get(k) for k in MATCH_KEY)


def full_row(row: dict, columns) -> tuple:
    return tuple(row.get(c) for c in columns)


def fanout_keys(current: list[dict], prior: list[dict]) -> set[tuple]:
    keys = {key_of(r) for r in current + prior if complete(r)}
    out = set()
    for k in keys:
        a = [full_row(r, CURRENT_COLUMNS) for r in current if complete(r) and key_of(r) == k]
        b = [full_row(r, PRIOR_DAY_COLUMNS) for r in prior if complete(r) and key_of(r) == k]
        if len(a) > 1 or len(b) > 1:
            out.add(k + (len(a), len(b), len(set(a)), len(set(b)), len(a) * len(b)))
    return out


def conflicting_resends(rows: list[dict]) -> set[tuple]:
    out = set()
    for k in {key_of(r) for r in rows if complete(r)}:
        values = [r.get("num_of_sub_reved") for r in rows if complete(r) and key_of(r) == k]
        distinct = set(values)
        if len(distinct) > 1:
            present = [v for v in values if v is not None]
            out.add(k + (len(distinct), min(present, default=None), max(present, default=None),
                         len(values)))
    return out


def value_disagreements(current: list[dict], prior: list[dict], column: str) -> set[tuple]:
    out = set()
    for a in current:
        for b in prior:
            if matches(a, b) and a.get(column) != b.get(column):
                out.add(key_of(a) + (a.get(column), b.get(column)))
    return out


def match_counts(current: list[dict], prior: list[dict]) -> tuple:
    pairs = sum(1 for a in current for b in prior if matches(a, b))
    a_only = sum(1 for a in current if not any(matches(a, b) for b in prior))
    b_only = sum(1 for b in prior if not any(matches(a, b) for a in current))
    return pairs, a_only, b_only, pairs + a_only + b_only, len(combine(current, prior))


def latest_snapshot(current: list[dict]) -> set[tuple]:
    cols = ("key", "bkg_cls_cd", "sub_cls_cd", "bod_dt", "flt_date", "num_of_sub_reved",
            "snap_shot_flg")
    out = set()
    for r in current:
        group = (r.get("key"), r.get("bkg_cls_cd"), r.get("sub_cls_cd"))
        dates = [o.get("bod_dt") for o in current
                 if (o.get("key"), o.get("bkg_cls_cd"), o.get("sub_cls_cd")) == group
                 and o.get("bod_dt") is not None]
        if dates and r.get("bod_dt") == max(dates):
            out.add(tuple(r.get(c) for c in cols))
    return out
