"""Test helpers for order-insensitive result comparison and building small inputs."""

import math
from contextlib import AbstractContextManager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taxonrisk.runtime import StoragePath


def make_arrow_table(ddl: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(ddl: str, rows) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(ddl, rows))


def to_tuples(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if not (isinstance(left, float) and isinstance(right, float)):
        return left == right
    both_nan = math.isnan(left) and math.isnan(right)
    return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    actual_cols, expected_cols = (
        [(f.name, f.type) for f in t.schema] for t in (actual, expected)
    )
    assert actual_cols == expected_cols, f"{actual_cols} != {expected_cols}"
    assert_same_rows(actual, expected)


def pairwise_auc(scores) -> float | None:
    """Compute ROC AUC from (label, probability) rows by comparing all positive-negative pairs."""
    positives = [p for label, p in scores if label == 1]
    negatives = [p for label, p in scores if label == 0]
    if not positives or not negatives:
        return None
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def fail_before_commit(table_name: str) -> AbstractContextManager:
    """Inject a failure after a batch is staged for the given table, but before it is committed."""
    original_rename = StoragePath.rename

    def rename_or_fail(staging_path: StoragePath, path: str) -> None:
        if f"/{table_name}/" in path:
            raise OSError("a stop made up for the test")
        original_rename(staging_path, path)

    return mock.patch.object(StoragePath, "rename", rename_or_fail)
