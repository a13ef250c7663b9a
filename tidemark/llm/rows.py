"""Helpers the operations share: new columns computed from texts, and written intermediate tables."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.sources.catalog import written

#: ASCII white space that separates words and is stripped from lines.
SPACE = b" \t\n\x0b\x0c\r"


#: Bytes of a batch that are Python objects at a time; whole batches of long texts would crowd a worker.
OBJECT_BYTES = 4 << 20


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about OBJECT_BYTES, or one row if that is longer."""
    for batch in batches:
        rows = max(1, batch.num_rows * OBJECT_BYTES // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_columns_from(df: DataFrame, inputs: list[str], fields: str, compute: Callable, whole: bool = False) -> DataFrame:
    """Add `fields` (a DDL string), which `compute(*values of inputs)` returns as one tuple per row.

    With `whole`, it takes lists of the values of many rows and returns the only field's as a list.
    Rows stream through Python in Arrow batches; the columns already there pass unchanged, but for
    those named like a new one, which it replaces.
    """
    new = StructType.fromDDL(fields)
    old = [field for field in df.schema.fields if field.name not in new.names]
    schema = StructType(old + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [field.type for field in to_arrow_schema(new)]
        for batch in small_batches(batches):
            values = [batch.column(c).to_pylist() for c in inputs]
            columns = [compute(*values)] if whole else zip(*map(compute, *values), strict=True)
            added = [pa.array(column, type) for column, type in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in old), *added], names=schema.names)

    return df.mapInArrow(run, schema)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    """The rows of each `key`, one group at a time, from batches in which equal keys stand together."""
    for _, rows in itertools.groupby((row for batch in small_batches(batches) for row in batch.to_pylist()), key=lambda row: row[key]):
        yield list(rows)


def stage(df: DataFrame) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and read it back (see `sources.catalog.written`)."""
    return written(df, "zstd")


def hidden_names(columns: Sequence[str], needed: Sequence[str]) -> dict[str, str]:
    """Names that clash with nothing for all `columns` but the `needed` ones."""
    return {c: f"_other_{i}" for i, c in enumerate(columns) if c not in needed}


def shown_again(result: DataFrame, hidden: dict[str, str]) -> DataFrame:
    """Give hidden columns their own names back; one that is named like a new column goes."""
    clashing = [h for c, h in hidden.items() if c in result.columns]
    return result.drop(*clashing).withColumnsRenamed({h: c for c, h in hidden.items() if h not in clashing})


def keeping_others(*needed: str) -> Callable:
    """For a function of a table that uses its `needed` columns and adds some: others may have any name."""
    def wrap(operate: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operate)
        def run(rows: DataFrame, *args, **options) -> DataFrame:
            hidden = hidden_names(rows.columns, needed)
            return shown_again(operate(rows.withColumnsRenamed(hidden), *args, **options), hidden)
        return run
    return wrap
