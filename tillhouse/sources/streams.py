"""Stream incoming Parquet files from a directory, and replay stored tables as streams."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.runtime import new_scratch_path, scratch_scope, repartition_if_small
from tillhouse.schemas import Table
from tillhouse.sources.folders import Folder


def read_stream(
    spark: SparkSession, path: str, table: Table, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files arriving under ``path``, using the table's declared schema.

    Set ``max_batch_bytes`` to process a backlog in multiple micro-batches.
    """
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    ).parquet(path)


def split_into_batches(
    rows: DataFrame, batches: int, together: str | None = None
) -> list[str]:
    """Write rows to Parquet partitioned by batch in one pass, and return the non-empty partition paths.

    Rows with the same value in the ``together`` column go to the same batch. Without it, rows are assigned
    randomly, so even duplicates may land in different batches.
    """
    output_dir = Folder(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "batches")
    )
    batch_id = (
        F.pmod(F.xxhash64(together), F.lit(batches))
        if together
        else F.floor(F.rand(1) * batches)
    )
    repartition_if_small(rows).withColumn("batch", batch_id).write.partitionBy(
        "batch"
    ).parquet(output_dir.path)
    return [f"{output_dir.path}/{name}" for name in output_dir.names()]


def replay_as_stream(
    rows: DataFrame,
    table: Table,
    start_query: Callable[[DataFrame], StreamingQuery],
    batches: int = 3,
    together: str | None = None,
) -> None:
    """Replay stored rows through a streaming query in several batches, for a backfill or a test run.

    The query runs as it would under a scheduler: it starts when a batch arrives, stops once it has
    caught up, and resumes from its checkpoint for the next batch.
    """
    spark = rows.sparkSession
    with scratch_scope(spark):
        landing_dir = Folder(spark, new_scratch_path(spark, "inbox"))
        for batch_index, batch_path in enumerate(
            split_into_batches(rows, batches, together)
        ):
            landing_dir.move_in(batch_path, f"arrival-{batch_index}")
            start_query(read_stream(spark, landing_dir.path, table)).awaitTermination()
