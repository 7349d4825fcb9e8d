"""Key decoding, the malformed-key test and the schema pre-flight check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.functions.keys import key_field_count, key_part_columns, malformed_key, split_part
from seatwise.jobs.schema_check import input_schema_check
from seatwise.schema import CURRENT_SCHEMA, PRIOR_DAY_SCHEMA, YOY_SCHEMA

# Keys invented for the tests, clean and broken in each way the check names.
KEYS = [
    ("20250310:0101:QHB:QXS:Y", False, 5, ("0101", "QHB", "QXS", "Y")),
    ("20250310:0101", True, 2, ("0101", "", "", "")),
    (":0101:QHB:QXS:Y:X", True, 6, ("0101", "QHB", "QXS", "Y")),
    (":0101:QHB:QXS:Y", True, 5, ("0101", "QHB", "QXS", "Y")),
    ("20250310:0101:QHB:QXS:y", True, 5, ("0101", "QHB", "QXS", "y")),
    ("20250310:0101:QHB:QXS:C ", True, 5, ("0101", "QHB", "QXS", "C ")),
    ("20250310: 0101:QHB:QXS:C", True, 5, (" 0101", "QHB", "QXS", "C")),
    ("20250310:0101:QHB::C", True, 5, ("0101", "QHB", "", "C")),
    ("", True, 1, ("", "", "", "")),
    ("20250310:0101:QHB:QXS:É", False, 5, ("0101", "QHB", "QXS", "É")),
    ("20250310:0101:QHB:QXS:é", True, 5, ("0101", "QHB", "QXS", "é")),
]


def test_key_fields_and_malformed_keys(spark):
    df = spark.createDataFrame([(k,) for k, *_ in KEYS] + [(None,)], "key string")
    out = df.select("key", malformed_key("key").alias("bad"), key_field_count("key").alias("n"),
                    *[c.alias(n) for n, c in key_part_columns("key").items()]).collect()
    got = {r["key"]: (r["bad"], r["n"], (r["ope_flt_no"], r["dep_ap"], r["arr_ap"], r["cmp_cls"]))
           for r in out}
    for key, bad, n, parts in KEYS:
        assert got[key] == (bad, n, parts), key
    assert got[None] == (None, None, (None, None, None, None))


def test_split_part_rejects_index_zero():
    with pytest.raises(ValueError):
        split_part("key", ":", 0)
    assert split_part(F.col("key"), ":", -1) is not None


def frame(spark, schema):
    return spark.createDataFrame([], schema)


def test_schema_check_accepts_the_standard_layout(spark):
    assert input_schema_check(spark, frame(spark, CURRENT_SCHEMA), frame(spark, PRIOR_DAY_SCHEMA),
                              frame(spark, YOY_SCHEMA)).count() == 0


def test_schema_check_reports_each_problem(spark):
    current = T.StructType([f if f.name != "seat_km" else T.StructField("seat_km", T.IntegerType())
                            for f in CURRENT_SCHEMA.fields if f.name != "route"]
                           + [T.StructField("extra", T.StringType())])
    prior = T.StructType([T.StructField(f.name.upper(), f.dataType) for f in PRIOR_DAY_SCHEMA.fields])
    target = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(YOY_SCHEMA.fields)][:40])
    target.fields[1] = T.StructField("c1", T.StringType())
    target.fields[7] = T.StructField("c7", T.LongType())
    target.fields[16] = T.StructField("c16", T.IntegerType())
    got = {tuple(r) for r in input_schema_check(spark, frame(spark, current), frame(spark, prior),
                                                frame(spark, T.StructType(target.fields))).collect()}
    expected = {("inventory_current", "route", "missing"),
                ("inventory_current", "seat_km", "type"),
                ("inventory_yoy", "seat_km", "type")}
    expected |= {("inventory_yoy", f.name, "missing") for f in YOY_SCHEMA.fields[40:]}
    assert got == expected
