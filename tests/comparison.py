"""Run a job's SQL in DuckDB and compare the two results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from tallygrid.plans.sql import load_job_statements


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """The result of a statement over the Parquet files in a folder."""
    with duckdb.connect() as database:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(database.sql(statement))


def load_expected_table(name: str, data_dir: str) -> pa.Table:
    """The result of the library's SQL file of that name."""
    return run_sql(load_job_statements([name])[name], data_dir)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Equal columns, types and rows in any order; doubles may differ in their last digits."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    doubles = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact = [name for name in actual.column_names if name not in doubles]
    order = [(name, "ascending") for name in exact + doubles]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in exact:
        if not actual[name].equals(expected[name]):
            pairs = zip(
                actual.select(exact).to_pylist(), expected.select(exact).to_pylist()
            )
            got, wanted = next(pair for pair in pairs if pair[0] != pair[1])
            raise AssertionError(f"got {got}, expected {wanted}")
    for name in doubles:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-9,
            err_msg=name,
        )
