"""Key integrity checks for the stored star schema and the insert log."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.integrity import check_integrity
from tillhouse.schemas import FACTS, INSERTS
from tillhouse.sources.inputs import read_dimensions, read_input


def run_check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the primary and foreign key violations of the star schema and of the facts waiting to go in."""
    fact_tables = {
        table.name: read_input(spark, data_dir, table) for table in (FACTS, INSERTS)
    }
    return check_integrity(read_dimensions(spark, data_dir), fact_tables)
