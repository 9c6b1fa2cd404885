"""Generic transformations for parsing string columns into typed columns."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import all_of, all_not_null
from tillhouse.functions.parsing import (
    Parser,
    is_blank,
    parse_count,
    parse_currency,
    parse_day_first_date,
    parse_percent,
)
from tillhouse.schemas import Table

OnError = Literal["fail", "null"]


def with_pushdown_barrier(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it at each reference.

    Predicate pushdown inlines a column's expression into filters, but Spark does not push them past a generator.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def is_malformed(text: Column, parsed: Column) -> Column:
    """Return true where a non-blank value failed to parse."""
    return parsed.isNull() & ~is_blank(text)


def parse_columns(rows: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Parse the given columns, replacing malformed values with null.

    Adds an ``is_valid`` flag and a ``raw_text`` struct that holds the original values for invalid rows only.
    """
    parsed_struct = F.struct(
        *[parse(F.col(column)).alias(column) for column, parse in parsers.items()]
    )
    parsed_columns = {column: F.col("_parsed")[column] for column in parsers}
    is_valid = all_of(
        ~is_malformed(F.col(column), value) for column, value in parsed_columns.items()
    )
    return (
        with_pushdown_barrier(rows, "_parsed", parsed_struct)
        .withColumn("is_valid", is_valid)
        .withColumn("raw_text", F.when(~F.col("is_valid"), F.struct(*parsers)))
        .withColumns(parsed_columns)
        .drop("_parsed")
    )


def clean_columns(
    rows: DataFrame, parsers: Mapping[str, Parser], on_error: OnError = "fail"
) -> DataFrame:
    """Parse the given columns. A malformed value becomes null or raises an error naming its column."""
    if on_error not in ("fail", "null"):
        raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")

    def clean_column(column: str, parse: Parser) -> Column:
        text = F.col(column)
        if on_error == "null":
            return parse(text)
        error = F.raise_error(
            F.concat(F.lit(f"Malformed value in column {column}: "), text)
        )
        return F.coalesce(parse(text), F.when(~is_blank(text), error))

    return rows.withColumns(
        {column: clean_column(column, parse) for column, parse in parsers.items()}
    )


def clean_currency(
    rows: DataFrame, columns: Sequence[str], on_error: OnError = "fail"
) -> DataFrame:
    """Parse dollar amounts such as ``$1,200.00`` into the money type."""
    return clean_columns(rows, dict.fromkeys(columns, parse_currency), on_error)


def clean_counts(
    rows: DataFrame, columns: Sequence[str], on_error: OnError = "fail"
) -> DataFrame:
    """Parse counts such as ``2,001`` into integers."""
    return clean_columns(rows, dict.fromkeys(columns, parse_count), on_error)


def clean_percent(
    rows: DataFrame, columns: Sequence[str], on_error: OnError = "fail", places: int = 6
) -> DataFrame:
    """Parse percentages, with or without a percent sign, into fractions."""
    return clean_columns(
        rows, dict.fromkeys(columns, partial(parse_percent, places=places)), on_error
    )


def clean_dates(
    rows: DataFrame,
    columns: Sequence[str],
    on_error: OnError = "fail",
    pattern: str | None = None,
) -> DataFrame:
    """Parse date strings as day-first, or with the Spark datetime ``pattern`` if one is given."""

    def parse_with_pattern(text: Column) -> Column:
        return F.try_to_date(F.trim(text), pattern)

    parse = parse_with_pattern if pattern else parse_day_first_date
    return clean_columns(rows, dict.fromkeys(columns, parse), on_error)


def rename_columns(rows: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename the given columns and leave the rest unchanged. Raise ``ValueError`` if any are missing."""
    if missing := [column for column in column_mapping if column not in rows.columns]:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
    return rows.withColumnsRenamed(dict(column_mapping))


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return rows.selectExpr(
        *[
            f"CAST({column} AS {sql_type}) AS {column}"
            for column, sql_type in table.types.items()
        ]
    )


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return rows.filter(all_not_null(keys))
