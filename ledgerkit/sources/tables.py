"""Parquet table readers.

Tables live as ``<base_dir>/<name>.parquet``.  Reading through ``spark.read`` keeps
column pruning and filter pushdown in the scan; nothing here collects data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: What Spark reports for a folder that is missing, or in which no file was ever committed.
_NOTHING_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def read_if_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write; any other error is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in _NOTHING_WRITTEN:
            return None
        raise


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customers")


def read_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchases")


def read_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "points")


def read_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "seeds")


def read_raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_lines")


def read_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "embeddings")
