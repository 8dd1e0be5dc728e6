"""Scan a landed table from a folder of Parquet files with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oreglint.session import ensure_utc
from oreglint.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema of ``name``."""
    ensure_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
