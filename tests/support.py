"""Helpers for building rows and comparing results."""

import math
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb

from tollbook.schema import USAGE_COLUMNS
from tollbook.session import HOT_KEY_ROWS, MAX_BROADCAST_BYTES
from tollbook.sources.dataset import TABLE_SCHEMAS
from tollbook.sources.local import create_local_df

# Force small inputs through the large-data code paths: disable broadcasts and lower the hot key threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MAX_BROADCAST_BYTES.name: "0",
    HOT_KEY_ROWS.name: "10",
}


def at(iso_string):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def event(
    customer=1, time="2024-03-05 08:00", service="VOICE", plan=10, charge="1", **details
):
    """Build a nine-column usage row, with defaults for unspecified fields."""
    values = {
        "customer_id": customer,
        "event_start_time": at(time) if isinstance(time, str) else time,
        "event_type": service,
        "rate_plan_id": plan,
        "charge": None if charge is None else Decimal(charge),
        "duration": 60.0,
        **details,
    }
    return tuple(values.get(name) for name in USAGE_COLUMNS)


def table(spark, name, rows):
    """Create a DataFrame with the schema of the named dataset table."""
    return create_local_df(spark, rows, TABLE_SCHEMAS[name])


def facts(spark, *events):
    return table(spark, "usage_facts", events)


def make_staged_df(spark, batches):
    """Create a staging DataFrame from ``{batch_id: events}``, with row IDs of ``1000 * batch_id + index``."""
    received_at = at("2024-08-31")
    rows = [
        (1000 * batch + n, batch, received_at, *row)
        for batch, rows in batches.items()
        for n, row in enumerate(rows)
    ]
    return table(spark, "usage_staged", rows)


def collect_tuples(df, *columns):
    """Collect a DataFrame or Arrow table as tuples, converting timestamps to UTC."""
    selected = df.select(list(columns)) if columns else df
    arrow_table = selected.toArrow() if hasattr(selected, "toArrow") else selected
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in arrow_table.to_pylist()
    ]


def _row_sort_key(row):
    exact_values = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    normalized = [
        str(value.normalize() if isinstance(value, Decimal) else value)
        for value in exact_values
    ]
    return normalized, [
        f"{value + 0:.6e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]


def assert_same_rows(actual, expected):
    """Assert that rows are equal, ignoring order and comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        *(sorted(rows, key=_row_sort_key) for rows in (actual, expected)), strict=True
    ):
        assert all(
            _values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def run_duckdb_query(data_dir, sql):
    """Run SQL in DuckDB against a dataset directory and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def list_parquet_files(warehouse, name="usage_events"):
    """Return the sorted paths of a table's Parquet files on disk."""
    return sorted(Path(warehouse.path(name).removeprefix("file:")).rglob("*.parquet"))


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
