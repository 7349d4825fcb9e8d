"""Readers for the inventory tables: catalog tables, Parquet folders and JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def quote_name(*parts: str) -> str:
    """A back-quoted multi-part identifier such as ```mart`.`inventory_yoy```."""
    for p in parts:
        if p is None or p.strip() == "":
            raise ValueError(f"empty identifier part in {parts!r}")
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def table_scan(spark: SparkSession, schema: str, table: str) -> DataFrame:
    """A whole catalog table whose schema and name are given at run time."""
    return spark.table(quote_name(schema, table))


def parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def inventory_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The current and prior-day inventory tables of a folder of Parquet tables."""
    return (parquet_table(spark, folder, "inventory_current"),
            parquet_table(spark, folder, "inventory_prior_day"))


def jdbc_scan(spark: SparkSession, url: str, table: str,
              partitioning: Mapping[str, object] | None = None,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """A table held in an external SQL database, read by the executors in parallel.

    ``partitioning`` gives ``column``, ``lowerBound``, ``upperBound`` and
    ``numPartitions``: each partition then issues its own range query, so no
    single task or the driver pulls the whole table.  Without it the table is
    read by one task, which only suits small tables.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partitioning:
        reader = (reader.option("partitionColumn", partitioning["column"])
                  .option("lowerBound", str(partitioning["lowerBound"]))
                  .option("upperBound", str(partitioning["upperBound"]))
                  .option("numPartitions", str(partitioning["numPartitions"])))
    return reader.load()
