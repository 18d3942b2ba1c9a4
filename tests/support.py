"""Test helpers for comparing Spark and DuckDB results, building inputs and injecting crashes."""

import io
import math
import posixpath
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.sources.drop_folder import DropFolder
from rosterlake.sources.extract import SCHEMAS, dataset_path
from rosterlake.sources.files import FileStore
from rosterlake.sources.table import Table

_CRASH_MESSAGE = "a crash made up for the test"


def day(text: str | None) -> date | None:
    return text and date.fromisoformat(text)


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a DataFrame from rows. `schema` is either a DDL string or a dataset name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def overwrite_table(table: Table, rows: Iterable[tuple]) -> None:
    """Overwrite the table with the given rows."""
    table.replace(frame(table.spark, table.schema.simpleString(), rows))


def write_extract(folder: Path, **datasets: Iterable[tuple]) -> str:
    """Write a Parquet extract and return its path. Unspecified datasets are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(datasets.get(name, ()), schema), dataset_path(str(folder), name)
        )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def deliver_csv(
    drop_folder: DropFolder, name: str, *lines: str, header: bool = True
) -> None:
    """Write a CSV file to the drop folder, prepending the feed's header by default."""
    Path(drop_folder.incoming, name).parent.mkdir(parents=True, exist_ok=True)
    text = "\n".join([drop_folder.feed.header, *lines] if header else lines)
    Path(drop_folder.incoming, name).write_text(
        f"{text}\n", encoding="utf-8", newline=""
    )


def run_with_injected_crashes(job: Callable[[], Any]) -> Any:
    """Inject a crash at each of a job's commit points, restarting it until it succeeds.

    Every durable write is committed by a rename. The job crashes just before its first rename and
    just after each of the first two renames into any directory, which covers a two-batch load.
    """
    original_move = FileStore.move
    hit_counts = Counter()

    def maybe_crash(crash_point: str, max_crashes: int) -> None:
        hit_counts[crash_point] += 1
        if hit_counts[crash_point] <= max_crashes:
            raise RuntimeError(_CRASH_MESSAGE)

    def move_with_crashes(file_store: FileStore, source: str, target: str) -> None:
        maybe_crash("start", max_crashes=1)
        original_move(file_store, source, target)
        maybe_crash(posixpath.dirname(target), max_crashes=2)

    with patch.object(FileStore, "move", move_with_crashes):
        while True:
            try:
                return job()
            except (RuntimeError, StreamingQueryException) as error:
                if _CRASH_MESSAGE not in str(error):
                    raise


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each dataset in the extract."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(dataset_path(data_dir, name)).create_view(name)
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps normalized to UTC."""
    table = _to_arrow(result)
    table = table.cast(_normalize_schema(table.schema))
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=_row_sort_key)


def physical_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_results_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = _to_arrow(result)
    assert _normalize_schema(actual.schema) == _normalize_schema(expected.schema)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_schema(schema: pa.Schema) -> pa.Schema:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        return (
            pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type
        )

    return pa.schema([(field.name, normalize_type(field.type)) for field in schema])


def _row_sort_key(row: tuple) -> list:
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return [(value is not None, value) for value in (*non_float_values, *row)]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
