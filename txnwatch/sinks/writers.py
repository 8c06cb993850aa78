"""Batch sinks: alerts as a Parquet table, or as printed alert lines in a text folder.
Writes are whole-folder and atomic per job through Spark's commit protocol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_alert_table(alerts: DataFrame, path: str, mode: str = "errorifexists") -> str:
    alerts.write.mode(mode).parquet(path)
    return path


def read_alert_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_text_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a single string column as a text folder, one line per row."""
    if len(lines.columns) != 1:
        raise ValueError("a text sink takes exactly one string column")
    lines.write.mode(mode).text(path)
    return path


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")
