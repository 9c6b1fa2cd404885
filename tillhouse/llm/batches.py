"""Helpers for running NumPy and Arrow code in Spark tasks, in batches of a few megabytes."""

import io
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import iter_runs
from tillhouse.runtime import get_checkpoint_dir
from tillhouse.sources.folders import Folder

Columns = Sequence[pa.Array | np.ndarray | Sequence]

SLICE_BYTES = 2**21

_SOURCE_ARCHIVE = "tillhouse-sources.zip"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it even if it is not installed."""
    sc = spark.sparkContext
    if any(path.endswith(_SOURCE_ARCHIVE) for path in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = Folder(
        spark, f"{get_checkpoint_dir(spark)}/tillhouse/sources-{uuid.uuid4().hex}"
    )
    folder.publish(_SOURCE_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{_SOURCE_ARCHIVE}")


def slice_batch(
    columns: Sequence[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Split a batch on row boundaries into chunks of about ``max_bytes`` of text, to limit memory usage."""
    row_sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    for row_slice in iter_runs(np.cumsum(row_sizes) // max_bytes):
        yield [column[row_slice] for column in columns]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow array to a list of UTF-8 byte strings. Nulls become empty."""
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def as_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings. Nulls become empty, and invalid UTF-8 bytes become U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that tasks can call to convert columns to a record batch with the given DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


def map_batches(
    df: DataFrame,
    schema: str,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Run ``mapInArrow`` with a ``transform`` that yields sequences of columns in ``schema`` order."""
    ship_package(df.sparkSession)
    build_batch = make_batch_builder(schema)
    return df.mapInArrow(lambda batches: map(build_batch, transform(batches)), schema)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Columns],
    *inputs: Column | str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of ``inputs``, without a shuffle.

    Existing columns with the same names are replaced. Only ``inputs`` are transferred from the JVM to Python.
    """
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    build_batch = make_batch_builder(schema)
    result_col = unique_column_name(df, "computed")

    def evaluate(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                build_batch(compute(*chunk)).to_struct_array()
                for chunk in slice_batch(columns, max_bytes)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again when filtering on its result.
    computed = df.withColumn(
        result_col, F.arrow_udf(evaluate, return_type).asNondeterministic()(*inputs)
    )
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in return_type.names}
    ).drop(result_col)
