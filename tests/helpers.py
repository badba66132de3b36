"""Helpers for building small test inputs and comparing results."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from questframe.operators.reshaping import create_literal_table
from questframe.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2024, 3, 1, tzinfo=UTC)


def collect_tuples(df):
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in df.toArrow().to_pylist()), key=_sort_key
    )


def to_sorted_pandas(df, *sort_columns):
    """Convert a DataFrame to pandas, sorted by the given columns."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def create_df_from_columns(spark, **columns):
    """Create a DataFrame from equal-length lists or arrays. NaN stays NaN and None becomes null."""
    return spark.createDataFrame(pa.table(columns))


def response(response_id, payload, status_code=200, hour=0, **keys):
    """Build a raw response record. The payload is serialised as JSON unless it is a string or None."""
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    fetched_at = START_TIME + timedelta(hours=hour)
    return {
        "response_id": response_id,
        "payload": text,
        "status_code": status_code,
        "fetched_at": fetched_at,
        **keys,
    }


def create_raw_df(spark, table_name, records):
    """Create a DataFrame with the declared schema of ``table_name``, filling missing columns with null."""
    names = [field.split()[0] for field in SCHEMAS[table_name].split(",")]
    return create_literal_table(
        spark,
        [[record.get(name) for name in names] for record in records],
        SCHEMAS[table_name],
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(df, expected, tolerance=1e-8):
    """Assert that a DataFrame has the same columns, types and rows as an Arrow table, ignoring row order."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_columns = [
        name for name in actual.column_names if name not in float_columns
    ] + float_columns
    actual_rows, expected_rows = (
        sorted(
            table.select(sort_columns).to_pylist(),
            key=lambda row: _sort_key(row.values()),
        )
        for table in (actual, expected)
    )
    for field in actual.schema:
        if not pa.types.is_nested(field.type):
            assert field.type == expected.schema.field(field.name).type, field.name
        actual_values, expected_values = (
            [row[field.name] for row in rows] for rows in (actual_rows, expected_rows)
        )
        if field.name in float_columns:
            assert [value is None for value in actual_values] == [
                value is None for value in expected_values
            ], field.name
            np.testing.assert_allclose(
                np.array(actual_values, float),
                np.array(expected_values, float),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        else:
            assert actual_values == expected_values, field.name


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row):
    return [
        (value is not None, repr(value) if isinstance(value, (list, dict)) else value)
        for value in row
    ]
