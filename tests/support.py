"""Helpers for building small tables and for comparing results."""

import importlib
import importlib.util
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeldex.cli import available_plans
from reeldex.sources.tables import SCHEMAS

Rows = Iterable[Sequence[Any] | Mapping[str, Any]]


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(rows: Rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling omitted fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Rows, schema: str) -> DataFrame:
    """Create a DataFrame; `schema` is either a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(rows, schema), StructType.fromDDL(schema))


def write_tables(output_dir: Path, **tables: Rows) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a DataFrame as plain dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def by_id(df: DataFrame, key: str = "id") -> dict[Any, dict[str, Any]]:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_sql(query: str, data_dir: str) -> list[dict[str, Any]]:
    """Run a DuckDB query against the input tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query)).to_pylist()


def assert_same_rows(
    actual: list[dict[str, Any]], expected: list[dict[str, Any]]
) -> None:
    """Assert equal rows in any order, with the same column order and a 1e-9 relative tolerance for doubles."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    sorted_results = [
        sorted(rows, key=lambda row: repr(_normalize_value(row)))
        for rows in (actual, expected)
    ]
    for left, right in zip(*sorted_results):
        assert _is_close(
            left, right
        ), f"of {len(actual)} and {len(expected)} rows:\n{left}\n{right}"
    assert len(actual) == len(expected)


def get_plan_sql(plan_name: str) -> str | None:
    """Return the SQL constant named after a plan from its sibling `_sql` module, or None if there is none."""
    module_name, function_name = plan_name.split(".")
    sql_module_name = f"reeldex.plans.{module_name}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(
        importlib.import_module(sql_module_name), function_name.upper(), None
    )


def assert_matches_sql(spark: SparkSession, plan_name: str, data_dir: str) -> None:
    """Assert that a plan and its reference SQL return the same rows for the same input tables."""
    result_df = available_plans()[plan_name](spark, data_dir)
    assert_same_rows(
        collect_dicts(result_df), run_sql(get_plan_sql(plan_name), data_dir)
    )


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return [_normalize_value(item) for item in value.values()]
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return f"{value + 0.0:.4f}" if isinstance(value, float) else value


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            _is_close(left[key], right[key]) for key in left
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
