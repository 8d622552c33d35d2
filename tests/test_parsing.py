"""Tests for splitting and casting raw CSV lines. All lines, including malformed ones, are synthetic."""

import csv
import io
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import at, get_physical_plan, table, collect_tuples
from tollbook.ingest import parsing
from tollbook.schema import USAGE_COLUMNS

VALID_FIELDS = dict(
    zip(
        USAGE_COLUMNS,
        "1,2024-03-05 08:00:00,VOICE,10,0,1,60,0.5,2024-03".split(","),
        strict=True,
    )
)
INVALID = object()

CONVERSIONS = {
    "customer_id": {
        " +007 ": 7,
        "-2147483648": -(2**31),
        "0" * 40 + "5": 5,
        "2147483648": INVALID,
        "1.0": INVALID,
        "１２": INVALID,
        "1\t": INVALID,
        "1\r": INVALID,
        " ": INVALID,
        "\N{BYTE ORDER MARK}1": INVALID,
    },
    "event_start_time": {
        "2024-03-05T10:00:00.120+02:00": at("2024-03-05 08:00:00.12"),
        " 2024-03-05 04:30:00-03:30 ": at("2024-03-05 08:00"),
        "2024-03-05 07:30:00-00:30": at("2024-03-05 08:00"),
        "2024-03-05 08:00:00.000001Z": at("2024-03-05 08:00:00.000001"),
        "2024-03-06 07:00:00+23": at("2024-03-05 08:00"),
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        "2024": INVALID,
        "2023-02-29 00:00:00": INVALID,
        "0000-01-01 00:00:00": INVALID,
        "2024-03-05 24:00:00": INVALID,
        "2024-03-05 23:59:60": INVALID,
        "2024-03-05 08:00:00.": INVALID,
        "2024-03-05 08:00:00.1234567": INVALID,
        "2024-03-05 08:00:00+0200": INVALID,
        "infinity": INVALID,
    },
    "event_type": {
        " sms ": " sms ",
        "📞" * 50: "📞" * 50,
        "x" * 49 + "   ": "x" * 49 + " ",
        "x" * 51: INVALID,
    },
    "duration": {
        "1.48e+02": 148.0,
        "5.": 5.0,
        "-.5": -0.5,
        "1d": INVALID,
        "NaN": INVALID,
        "1e999": INVALID,
    },
    "charge": {
        "-0.123456785": Decimal("-0.12345679"),
        "0.123456784" + "9" * 60: Decimal("0.12345678"),
        "5e-9": Decimal("0.00000001"),
        "1e-999999999": 0,
        "0e999": 0,
        "9999999999.999999994": Decimal("9999999999.99999999"),
        "9999999999.999999995": INVALID,
        "1e999999999": INVALID,
        "NaN": INVALID,
    },
    "month": {"2024-01  ": "2024-01", "N/A": "N/A", "2024-01-01": INVALID},
}


def make_lines_df(spark, raw_lines):
    return table(
        spark,
        "usage_lines",
        [(1, line_no, line) for line_no, line in enumerate(raw_lines)],
    )


def make_csv_line(**overrides):
    return ",".join({**VALID_FIELDS, **overrides}.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("column", CONVERSIONS)
def test_casts_valid_values_and_rejects_invalid_values(spark, configure, column, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = CONVERSIONS[column]
    parsed_df = parsing.parse_lines(
        make_lines_df(spark, [make_csv_line(**{column: text}) for text in cases])
    ).orderBy("line_no")
    expected = [
        (None, "bad_value", column) if value is INVALID else (value, None, None)
        for value in cases.values()
    ]
    assert collect_tuples(parsed_df, column, "reason", "column_name") == expected


def test_field_counts(spark):
    expected_counts = {
        "": 0,
        " ": 1,
        "," * 8: 9,
        '"a,b",c': 2,
        '"",""""': 2,
        "a\\,b": 2,
        'a"b': None,
        '"a"b': None,
        ' "a"': None,
        '"open': None,
        '"x""y",' * 20_000: 20_001,
        '"' + '""' * 50_000: None,
    }
    split_df = parsing.split_fields(make_lines_df(spark, expected_counts))
    assert dict(collect_tuples(split_df, "raw_line", "field_count")) == expected_counts


def test_reports_highest_priority_error_and_its_leftmost_column(spark):
    expected_errors = {
        make_csv_line(customer_id="x") + ",extra": ("field_count", None),
        make_csv_line(customer_id="", duration="x", month="too long"): (
            "bad_value",
            "duration",
        ),
        make_csv_line(event_type='""', charge=""): ("missing_key", "event_type"),
    }
    rejected_df = parsing.select_rejected_lines(
        parsing.parse_lines(
            make_lines_df(spark, [make_csv_line(duration=""), *expected_errors])
        )
    )
    assert {
        row[0]: row[1:]
        for row in collect_tuples(rejected_df, "raw_line", "reason", "column_name")
    } == expected_errors


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(',"\\ aé📞', max_size=6), min_size=9, max_size=9),
        min_size=20,
        max_size=40,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    split_df = parsing.split_fields(
        make_lines_df(spark, buffer.getvalue().splitlines())
    ).orderBy("line_no")
    assert collect_tuples(split_df, *USAGE_COLUMNS) == [
        tuple(field or None for field in record) for record in records
    ]


def test_filtering_valid_rows_splits_each_line_once(spark, sample_dir):
    lines_df = spark.read.parquet(f"{sample_dir}/usage_lines.parquet")
    plan = get_physical_plan(parsing.select_typed_rows(parsing.parse_lines(lines_df)))
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan
