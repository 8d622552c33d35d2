"""Parse raw lines (file_id, line_no, raw_line) into typed usage rows without a shuffle."""

from pyspark.sql import DataFrame

from tollbook.functions import fields
from tollbook.schema import EVENT_KEY_COLUMNS, FILE_ORDER, USAGE_COLUMNS

FIELD_COUNT = len(USAGE_COLUMNS)

# Rejection reasons in order of precedence. If several apply to a line, the first is reported.
BAD_ENCODING = "bad_encoding"
WRONG_FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
MISSING_KEY = "missing_key"


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``field_count`` and the nine fields as strings, all null unless the line has exactly nine.

    The count is 0 for a blank line and null for a line with malformed quoting. Empty fields are null.
    """
    field_exprs = [
        f"if(array_size(parts) = {FIELD_COUNT}, nullif(parts[{position}], ''), NULL) AS {name}"
        for position, name in enumerate(USAGE_COLUMNS)
    ]
    split_lines = lines.selectExpr("*", f"{fields.split_line('raw_line')} AS parts")
    return split_lines.selectExpr(
        *lines.columns, "array_size(parts) AS field_count", *field_exprs
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into its ``field_count``, nine typed values and any validation error.

    ``reason`` is null for a valid line. Otherwise ``column_name`` is the leftmost column
    with that error, and ``raw_line`` is retained for the quarantine table.
    """
    checks = [
        ("NOT is_valid_utf8(raw_line)", BAD_ENCODING, "NULL"),
        (f"field_count IS DISTINCT FROM {FIELD_COUNT}", WRONG_FIELD_COUNT, "NULL"),
        *(
            (f"{name} IS NOT NULL AND typed_{name} IS NULL", BAD_VALUE, f"'{name}'")
            for name in USAGE_COLUMNS
        ),
        *((f"{name} IS NULL", MISSING_KEY, f"'{name}'") for name in EVENT_KEY_COLUMNS),
    ]
    when_clauses = " ".join(
        f"WHEN {cond} THEN array('{reason}', {column})"
        for cond, reason, column in checks
    )
    return (
        split_fields(lines)
        .selectExpr(
            "*",
            *(
                f"{convert(name)} AS typed_{name}"
                for name, convert in fields.CONVERSIONS.items()
            ),
        )
        # Use explode to block predicate pushdown. Otherwise, a filter on reason would inline
        # every conversion, and each line would be split dozens of times.
        .selectExpr("*", f"explode(array(CASE {when_clauses} END)) AS fault")
        .selectExpr(
            *(name for name in lines.columns if name != "raw_line"),
            "field_count",
            *(f"typed_{name} AS {name}" for name in USAGE_COLUMNS),
            "if(fault IS NULL, NULL, make_valid_utf8(raw_line)) AS raw_line",
            "fault[0] AS reason",
            "fault[1] AS column_name",
        )
    )


def select_typed_rows(parsed: DataFrame) -> DataFrame:
    """Return rows whose nine values all cast successfully, including those with a missing key field."""
    return parsed.filter(f"reason IS NULL OR reason = '{MISSING_KEY}'").select(
        *FILE_ORDER, *USAGE_COLUMNS
    )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return rows that passed validation."""
    return parsed.filter("reason IS NULL").select(*FILE_ORDER, *USAGE_COLUMNS)


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return invalid lines with their raw text and rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(
        *FILE_ORDER, "raw_line", "reason", "column_name"
    )
