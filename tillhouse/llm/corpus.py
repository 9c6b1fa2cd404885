"""Helpers for reading the corpus tables and splitting them into training and evaluation sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages`` or ``embeddings`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_fold(key: str, fold: int, num_folds: int) -> Column:
    """Return true where the key string's CRC-32 modulo ``num_folds`` equals ``fold``. Null keys are in no fold."""
    return (F.crc32(F.col(key).cast("string")) % num_folds).eqNullSafe(fold)
