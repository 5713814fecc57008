"""Helpers for building small input tables and comparing results with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from touchledger.definitions import build_definition_sql
from touchledger.models.lineage import Models
from touchledger.session import HEAVY_KEY_ROWS, SMALL_GRAPH_EDGES, SMALL_TABLE_BYTES
from touchledger.sources.files import Folder
from touchledger.sources.schemas import TABLES
from touchledger.sources.tables import create_local_df

START = datetime(2025, 1, 27)

# Low thresholds that force a few hundred rows through the code paths meant for cluster-scale data.
LARGE_SCALE_CONF = {
    HEAVY_KEY_ROWS: "25",
    SMALL_GRAPH_EDGES: "4",
    SMALL_TABLE_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def timestamp_at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from Monday, 27 January 2025."""
    return START + timedelta(days=days, **timedelta_kwargs)


def day(days: int) -> date:
    """Return the date ``days`` days after Monday, 27 January 2025."""
    return timestamp_at(days).date()


def make_touch(
    user,
    timestamp,
    channel="email",
    campaign="spring",
    session=None,
    device="phone",
    page="/",
    seconds=60,
) -> tuple:
    """Build a ``raw_events`` row. The session ID is derived from the user and timestamp by default."""
    return (
        f"{user} {timestamp}" if session is None else session,
        user,
        timestamp,
        channel,
        campaign,
        device,
        page,
        seconds,
    )


def order(user, timestamp, value=100.0) -> tuple:
    """Build a ``conversions`` row for a completed order."""
    return (user, True, timestamp, value)


def create_models(spark: SparkSession, **tables: Sequence[tuple]) -> Models:
    """Create ``Models`` backed by the given rows. Omitted tables are empty."""
    return Models(
        lambda table: create_local_df(spark, tables.get(table, []), TABLES[table])
    )


def write_parquet_file(
    data_dir: Path, table: str, rows: Iterable[tuple], file_stem: str = "part-0"
) -> None:
    """Add one Parquet file to a table in a data directory."""
    schema = to_arrow_schema(TABLES[table])
    (data_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        data_dir / f"{table}.parquet" / f"{file_stem}.parquet",
    )


def write_data_dir(
    data_dir: Path, tables: Mapping[str, Sequence[tuple]], files: int = 1
) -> str:
    """Write a data directory, distributing each table's rows round-robin across files. Omitted tables are empty."""
    for table in TABLES:
        for part in range(files):
            write_parquet_file(
                data_dir, table, tables.get(table, [])[part::files], f"part-{part}"
            )
    return str(data_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stopping_at_commit(number: int) -> Iterator[None]:
    """Inject and expect a crash at commit ``number``, after its data files are written but before it is recorded."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if int(name.removesuffix(".json")) == number:
            raise RuntimeError("stopped by the test")
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "create_text", create_text_or_fail)
        yield


def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return conn


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition against a data directory and return the result."""
    with _connect_duckdb(data_dir) as conn:
        return conn.sql(build_definition_sql(name)).to_arrow_table()


def query_reference_sql(data_dir: str, name: str, query: str) -> list[tuple]:
    """Run ``query`` with the named SQL definition registered as the view ``stated``."""
    with _connect_duckdb(data_dir) as conn:
        conn.sql(build_definition_sql(name)).create_view("stated")
        return conn.sql(query).fetchall()


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (f.name, pa.list_(f.type.value_type) if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, then rounded floats, so that floating-point noise does not affect the order."""
    exact_keys, float_keys = {}, {}
    for name, values in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_floating(values.type):
            float_keys[name] = pc.round(values, 6)
        elif pa.types.is_list(values.type):
            exact_keys[name] = pc.binary_join(values.cast(pa.list_(pa.string())), "|")
        else:
            exact_keys[name] = values
    return table.take(
        pc.sort_indices(
            pa.table(exact_keys | float_keys),
            [(name, "ascending") for name in exact_keys | float_keys],
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"\n   got {_column_types(actual)}\nwanted {_column_types(expected)}"
    actual, expected, min_rows = (
        _sort_rows(actual),
        _sort_rows(expected),
        min(len(actual), len(expected)),
    )
    is_equal = np.full(min_rows, True)
    for actual_col, expected_col in zip(
        actual[:min_rows].columns, expected[:min_rows].columns, strict=True
    ):
        if pa.types.is_floating(actual_col.type):
            same_value = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            same_value = np.array(
                list(
                    map(operator.eq, actual_col.to_pylist(), expected_col.to_pylist())
                ),
                dtype=bool,
            )
        is_equal &= same_value | (
            actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
        )
    for index in np.flatnonzero(~is_equal)[:1]:
        raise AssertionError(
            f"\n   got {actual.take([index]).to_pylist()}\nwanted {expected.take([index]).to_pylist()}"
        )
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
