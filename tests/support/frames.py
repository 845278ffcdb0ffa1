"""Helpers for inspecting DataFrames and comparing them with DuckDB query results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringlake.schemas import INPUT_TABLES


def create_df_from_tuples(spark, rows, schema_ddl):
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in {
            *INPUT_TABLES,
            *(path.stem for path in Path(data_dir).glob("*.parquet")),
        }:
            table_path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order and float rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols])
        for table in (actual, expected)
    )
    if not all(actual[name].equals(expected[name]) for name in exact_cols):
        row_pairs = zip(
            actual.select(exact_cols).to_pylist(),
            expected.select(exact_cols).to_pylist(),
        )
        actual_row, expected_row = next(
            pair for pair in row_pairs if pair[0] != pair[1]
        )
        raise AssertionError(f"{actual_row}\nis not\n{expected_row}")
    for name in float_cols:
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            1e-9,
            1e-12,
            err_msg=name,
        )


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` matches the DuckDB query result and return the number of rows compared."""
    expected = run_sql(data_dir, sql)
    assert_same_rows(df.toArrow(), expected)
    return expected.num_rows


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def values(df, column):
    return [value for (value,) in collect_sorted_tuples(df, column)]


def get_physical_plan(df):
    """Return the physical plan as text. Once `df` has been collected, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_data_files(df):
    return {path for path in df.inputFiles() if path.endswith(".parquet")}


def count_scanned_rows(df):
    """Execute `df` and return the total number of rows output by its Parquet scans."""

    def sum_scan_rows(node):
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return sum_scan_rows(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
