"""Helpers for building test tables and comparing job results with their SQL definitions."""

import math
import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.definitions import get_sql_definition
from tillhouse.schemas import (
    CSV_HEADERS,
    CSV_LINES,
    FEED,
    INSERTS,
    MARGIN,
    MONEY,
    STAR_SCHEMA,
)
from tillhouse.sources.inputs import input_path

INPUT_TABLES = (FEED, CSV_LINES, INSERTS, *STAR_SCHEMA)
HEADER = ",".join(CSV_HEADERS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
    MARGIN: pa.decimal128(5, 2),
}


def sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / f"sf{scale_factor}")


def _coerce_value(value, sql_type):
    if value is not None and sql_type.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and sql_type == "timestamp_ntz":
        return datetime.fromisoformat(value)
    return value


def create_arrow_table(column_types, rows):
    """Build an Arrow table from dicts (missing columns become null) or tuples in column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    return pa.table(
        {
            column: pa.array(
                [_coerce_value(record.get(column), sql_type) for record in records],
                _ARROW_TYPES[sql_type],
            )
            for column, sql_type in column_types.items()
        }
    )


def create_df(spark, schema, rows):
    """Create a DataFrame, where ``schema`` is a ``Table`` or a dict of column types."""
    column_types = schema if isinstance(schema, dict) else schema.types
    ddl = ", ".join(
        f"`{column}` {sql_type}" for column, sql_type in column_types.items()
    )
    return spark.createDataFrame(create_arrow_table(column_types, rows), ddl)


def write_inputs(data_dir, rows_by_table):
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table.types, rows_by_table.get(table, [])),
            input_path(str(data_dir), table),
        )
    return str(data_dir)


def make_feed_row(row_seq, **changes):
    return {
        "row_seq": row_seq,
        "source_file": "a.csv",
        "retailer_name": "Acme",
        "retailer_id": 101,
        "invoice_date": "05/01/2021",
        "region": "East",
        "state": "Maine",
        "city": "Portland",
        "product_name": "Cap",
        "price_per_unit": "$10.00",
        "units_sold": "2",
        "total_sales": "$20.00",
        "operating_profit": "$6.00",
        "operating_margin": "30%",
        "sales_method": "Online",
    } | changes


def make_fact_row(transaction_id, **changes):
    return {
        "transaction_id": transaction_id,
        "retailer_entry_id": 1,
        "product_id": 1,
        "location_id": 1,
        "invoice_date": "2023-01-05",
        "units_sold": 2,
        "total_sales": "20.00",
        "operating_profit": "6.00",
        "operating_margin": "0.30",
        "sales_method": "Online",
        "inserted_at": "2024-01-01 12:00",
    } | changes


def csv_lines(files):
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{input_path(data_dir, table)}'"
        )
    return connection


def assert_matches_sql_definition(result_df, job_name, data_dir):
    """Assert that the schema and rows match the job's SQL definition, with a 1e-9 tolerance for doubles."""
    expected = connect_duckdb(data_dir).sql(get_sql_definition(job_name))
    duckdb_to_spark = {
        "INTEGER": "int",
        "VARCHAR": "string",
        "TIMESTAMP": "timestamp_ntz",
    }
    expected_types = [
        duckdb_to_spark.get(str(sql_type), str(sql_type).lower())
        for sql_type in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))

    double_mask = [sql_type == "double" for sql_type in expected_types]

    def project_row(row, select_doubles):
        return tuple(
            value
            for value, is_double in zip(row, double_mask)
            if is_double == select_doubles
        )

    expected_rows = expected.fetchall()
    actual_rows = result_df.collect()
    expected_keys, actual_keys = (
        Counter(project_row(row, False) for row in rows)
        for rows in (expected_rows, actual_rows)
    )
    missing = list(expected_keys - actual_keys)
    unexpected = list(actual_keys - expected_keys)
    assert (
        not missing and not unexpected
    ), f"missing {missing[:3]}, surplus {unexpected[:3]}"

    expected_doubles = {
        project_row(row, False): project_row(row, True) for row in expected_rows
    }
    for row in actual_rows:
        for expected_value, value in zip(
            expected_doubles[project_row(row, False)], project_row(row, True)
        ):
            both_non_null = expected_value is not None and value is not None
            assert (
                math.isclose(expected_value, value, rel_tol=1e-9, abs_tol=1e-9)
                if both_non_null
                else expected_value == value
            ), row


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df):
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
