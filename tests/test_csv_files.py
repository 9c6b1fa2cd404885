"""Tests for reading and writing CSV files on disk. The malformed lines are synthetic."""

import csv
import gzip
import io
import itertools
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    HEADER,
    assert_matches_sql_definition,
    make_fact_row,
    create_df,
    collect_sorted_rows,
    sample_data_dir,
    settings,
)
from tillhouse.functions.csv_fields import field_value, split_fields
from tillhouse.plans.csv_loading import load_csv_folder, write_files
from tillhouse.plans.export import get_current_export_path, export_sales, read_export
from tillhouse.plans.loading import FULL_LOAD
from tillhouse.runtime import new_scratch_path, scratch_scope
from tillhouse.schemas import FACTS, LOCATION, PRODUCT, RETAILER, SALE_COLUMNS
from tillhouse.sources.csv_files import (
    validate_files,
    parse_lines,
    read_csv_folder,
    read_csv_lines,
    read_sales_csv,
)
from tillhouse.sources.inputs import read_dimensions, read_input

RECORD = 'Acme,101,05/01/2021,East,Maine,Portland,Cap,$10.00,499,"$4,990.00",$1.00,30%,Online'


def parse_csv_lines(spark, lines):
    lines_df = create_df(spark, {"line": "string"}, [(line,) for line in lines])
    return [
        row[0]
        for row in lines_df.select(
            F.transform(split_fields(F.col("line")), field_value)
        ).collect()
    ]


@hypothesis_settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.text('",\\ aé😀'), min_size=1), min_size=30),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_fields_round_trip_through_standard_csv_writer(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert parse_csv_lines(spark, buffer.getvalue().splitlines()) == [
        [value or None for value in row] for row in records
    ]


def test_lines_with_misplaced_or_unclosed_quotes_parse_to_null(spark):
    lines = ['a"b', '"a', '"a"b', 'a,"b""', ' "a"', '"a" ,b', '"', 'a""']
    assert parse_csv_lines(spark, lines) == [None] * len(lines)


def test_parses_long_lines_without_truncation(spark):
    quoted_line = '"' + 'a""' * 200_000 + '"'
    wide_line = "a," * 200_000 + "a"
    assert parse_csv_lines(spark, [quoted_line, wide_line, quoted_line[:-1]]) == [
        ['a"' * 200_000],
        ["a"] * 200_001,
        None,
    ]


def test_lines_are_numbered_across_splits(spark, tmp_path):
    input_dir = tmp_path / "in box+%20"
    line_counts = {"a.csv": 3000, "sub/a.csv": 5, "b + é%.CSV": 700}
    for name, line_count in line_counts.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(
            "".join(
                f"{n if n % 9 else ''}\r\n" for n in range(1, line_count + 1)
            ).encode()
        )
    (input_dir / "notes.txt").write_text("not a delivery")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = collect_sorted_rows(read_csv_folder(spark, str(input_dir)))
    assert lines == sorted(
        (name, n, str(n) if n % 9 else "")
        for name in line_counts
        for n in range(1, line_counts[name] + 1)
    )


def test_reads_gzip_files_and_rejects_non_utf8_lines(spark, tmp_path):
    text = f"{HEADER}\n{RECORD.replace('Acme', 'Émile')}\n"
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode("utf-8-sig")))
    (tmp_path / "latin.csv").write_bytes(text.encode("latin-1"))
    contents = read_sales_csv(spark, str(tmp_path))
    assert collect_sorted_rows(contents.records, "file_name", "retailer_name") == [
        ("packed.csv.gz", "Émile")
    ]
    assert collect_sorted_rows(contents.broken_lines) == [("latin.csv", 2)]


def test_csv_folder_results_match_lines_table(spark, tmp_path):
    data_dir = sample_data_dir(0.01)
    for name, _, text in collect_sorted_rows(read_csv_lines(spark, data_dir)):
        with open(tmp_path / name, "a", encoding="utf-8") as file:
            print(text, file=file)
    assert_matches_sql_definition(
        read_sales_csv(spark, str(tmp_path)).records, "read_sales_csv", data_dir
    )
    validation_results = validate_files(
        parse_lines(read_csv_folder(spark, str(tmp_path)))
    )
    assert_matches_sql_definition(validation_results, "validate_csv_files", data_dir)


def test_skipped_lines_and_files_are_reported(spark, tmp_path, caplog):
    (tmp_path / "torn.csv").write_text("\n".join([HEADER, RECORD, RECORD[:30]]))
    (tmp_path / "headless.csv").write_text(RECORD)
    contents = read_sales_csv(spark, str(tmp_path))
    assert collect_sorted_rows(contents.records, "line_no", "total_sales") == [
        (2, "$4,990.00")
    ]
    assert collect_sorted_rows(contents.broken_lines) == [("torn.csv", 3)]
    assert collect_sorted_rows(contents.unusable_files) == [("headless.csv",)]
    assert "1 broken CSV line(s) and 1 file(s)" in caplog.text


def test_export_round_trips_through_csv_loader(spark, odd_data, tmp_path):
    export_path = export_sales(
        read_input(spark, odd_data, FACTS),
        read_dimensions(spark, odd_data),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        validate_files(parse_lines(read_csv_folder(spark, export_path)))
        .select("status")
        .distinct()
    ) == [("ok",)]
    exported = collect_sorted_rows(read_export(spark, str(tmp_path)), *SALE_COLUMNS)
    assert (
        collect_sorted_rows(read_sales_csv(spark, export_path).records, *SALE_COLUMNS)
        == exported
    )


def test_export_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product('",\\\n\r\t #a\ufeff\0', repeat=length)
    ]
    dimensions = {table: create_df(spark, table, []) for table in (RETAILER, LOCATION)}
    dimensions[PRODUCT] = create_df(
        spark, PRODUCT, [(n, text, "1.00") for n, text in enumerate(texts)]
    )
    facts = create_df(
        spark,
        FACTS,
        [
            make_fact_row(n, product_id=n, sales_method=text)
            for n, text in enumerate(texts)
        ],
    )
    export_sales(facts, dimensions, str(tmp_path))
    exported = collect_sorted_rows(
        read_export(spark, str(tmp_path)),
        "transaction_id",
        "product_name",
        "sales_method",
    )
    assert exported == [(n, text, text) for n, text in enumerate(texts)]


def test_only_successful_export_replaces_previous_export(spark, tmp_path):
    product_name = ' two\nlines, "quoted" \\ '
    dimensions = {table: create_df(spark, table, []) for table in (RETAILER, LOCATION)}
    dimensions[PRODUCT] = create_df(spark, PRODUCT, [(1, product_name, "1.00")])
    export_root = str(tmp_path)
    export_sales(
        create_df(spark, FACTS, [make_fact_row(1, invoice_date="2022-07-01")]),
        dimensions,
        export_root,
    )
    facts = create_df(
        spark, FACTS, [make_fact_row(2), make_fact_row(3, invoice_date=None)]
    )
    export_path = export_sales(facts, dimensions, export_root)
    with pytest.raises(Exception, match="made-up failure"):
        export_sales(
            facts.repartition(2).filter(F.raise_error("made-up failure").isNull()),
            dimensions,
            export_root,
        )

    assert get_current_export_path(spark, export_root) == export_path
    assert collect_sorted_rows(
        read_export(spark, export_root), "transaction_id", "product_name"
    ) == [(2, product_name), (3, product_name)]
    partitions = sorted(
        partition_dir.name
        for partition_dir in (tmp_path / Path(export_path).name).glob("month=*")
    )
    assert partitions == ["month=2023-01", "month=undated"]


def test_loading_export_folder_avoids_duplicates_and_isolates_multiline_records(
    spark, tmp_path, caplog
):
    dimensions = {
        RETAILER: create_df(spark, RETAILER, []),
        PRODUCT: create_df(spark, PRODUCT, [(1, "Cap", "1"), (2, "two\nlines", "1")]),
        LOCATION: create_df(spark, LOCATION, [(1, "East", "Maine", "Bangor")]),
    }
    sales = [
        make_fact_row(n, invoice_date=f"2023-0{1 + n % 3}-01", units_sold=n)
        for n in range(99)
    ]
    facts = create_df(
        spark, FACTS, [*sales, make_fact_row(99, product_id=2)]
    ).repartition(8)
    for _ in range(2):
        export_sales(facts, dimensions, str(tmp_path / "exports"))
    report = load_csv_folder(
        spark, str(tmp_path / "exports"), str(tmp_path / "warehouse"), FULL_LOAD
    )
    assert collect_sorted_rows(report.facts, "units_sold") == [(n,) for n in range(99)]
    assert collect_sorted_rows(report.files, "status") == [
        ("broken",),
        ("ok",),
        ("ok",),
        ("ok",),
    ]
    assert "1 fact(s), the first being 99, have a line break" in caplog.text


def test_fully_quoted_lines_follow_standard_parsing_rules(spark, tmp_path):
    line_suffix = "".join(
        f',"{value}"' for value in next(csv.reader([RECORD]))[1:]
    ).encode()
    valid_fields = {
        '"A,b"': "A,b",
        '""': None,
        '","': ",",
        '"a"",""b"': 'a","b',
        '"é😀"': "é😀",
        '"\ufffd"': "\ufffd",
    }
    invalid_fields = [
        b'"a"b"',
        b'"a',
        b' "a"',
        b'"a","b"',
        b'"\xc9mile"',
        b'"\xed\xa0\x80"',
        b'"\xc0\xa2"',
    ]
    lines = [
        first_field + line_suffix
        for first_field in [*map(str.encode, valid_fields), *invalid_fields]
    ]
    (tmp_path / "a.csv").write_bytes(
        b"\n".join([HEADER.encode(), *lines, line_suffix[1:]])
    )
    contents = read_sales_csv(spark, str(tmp_path))
    expected = [(n, name, "Online") for n, name in enumerate(valid_fields.values(), 2)]
    assert (
        collect_sorted_rows(
            contents.records, "line_no", "retailer_name", "sales_method"
        )
        == expected
    )
    assert collect_sorted_rows(contents.broken_lines, "line_no") == [
        (n,) for n in range(len(valid_fields) + 2, len(lines) + 3)
    ]


@pytest.mark.parametrize(
    "last_line, loaded",
    [(RECORD, "abc"), (RECORD[:30], "ac")],
    ids=["all good", "one refused"],
)
def test_full_load_stages_parsed_records_once(
    spark, warehouse, tmp_path, last_line, loaded
):
    (input_dir := tmp_path / "inbox").mkdir()
    for name in "abc":
        (input_dir / f"{name}.csv").write_text(
            "\n".join([HEADER, RECORD, last_line if name == "b" else RECORD])
        )
    with scratch_scope(spark), warehouse.change() as transaction:
        report = write_files(
            transaction, read_csv_folder(spark, str(input_dir)), FULL_LOAD
        )
        staged_dfs = [
            spark.read.parquet(str(path))
            for path in Path(new_scratch_path(spark, "any")).parent.iterdir()
        ]
        assert sum("total_sales" in df.columns for df in staged_dfs) == 1
    source_positions = itertools.product([f"{name}.csv" for name in loaded], (2, 3))
    expected = [(n, *position) for n, position in enumerate(source_positions, 1)]
    assert (
        collect_sorted_rows(report.facts, "transaction_id", "source_file", "row_seq")
        == expected
    )
