"""Read input tables stored in a single directory as ``<table name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import DIMENSIONS, Dimension, Table


def input_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(table.ddl).parquet(input_path(data_dir, table))


def read_inputs(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_input(spark, data_dir, table) for table in tables]


def read_dimensions(spark: SparkSession, data_dir: str) -> dict[Dimension, DataFrame]:
    return {
        dimension: read_input(spark, data_dir, dimension) for dimension in DIMENSIONS
    }
