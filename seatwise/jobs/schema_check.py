"""Pre-flight check that the inputs and the target fit the year-over-year load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seatwise.schema import CURRENT_SCHEMA, PRIOR_DAY_SCHEMA, YOY_SCHEMA
from seatwise.sinks.catalog import positional_problems, storable


def input_problems(table_name: str, found: T.StructType, required: T.StructType
                   ) -> list[tuple[str, str, str]]:
    """Required columns an input lacks (by name, ignoring case) or cannot hold."""
    have = {f.name.lower(): f.dataType for f in found.fields}
    out = []
    for f in required.fields:
        dtype = have.get(f.name.lower())
        if dtype is None:
            out.append((table_name, f.name, "missing"))
        elif not storable(f.dataType, dtype):
            out.append((table_name, f.name, "type"))
    return out


def target_problems(table_name: str, found: T.StructType) -> list[tuple[str, str, str]]:
    """Output positions the target lacks or whose type cannot hold the output."""
    return [(table_name, col, problem) for col, problem in positional_problems(YOY_SCHEMA, found)]


def input_schema_check(spark: SparkSession, current: DataFrame, prior_day: DataFrame,
                       target: DataFrame, names=("inventory_current", "inventory_prior_day",
                                                 "inventory_yoy")) -> DataFrame:
    """One row per problem (table_name, column_name, problem); none when all fits.

    Only the three schemas are inspected; no rows are read.
    """
    problems = (input_problems(names[0], current.schema, CURRENT_SCHEMA)
                + input_problems(names[1], prior_day.schema, PRIOR_DAY_SCHEMA)
                + target_problems(names[2], target.schema))
    return spark.createDataFrame(problems, "table_name string, column_name string, problem string")
