"""Run a Python step over text in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, text: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts, or lists of numbers, have at most ``limit`` bytes.

    A single longer text is a part of its own.
    """
    column = batch.column(text)
    sizes = pc.multiply(pc.list_value_length(column), column.type.value_type.bit_width // 8) \
        if pa.types.is_list(column.type) else pc.binary_length(column)
    sizes = pc.fill_null(sizes, 0).to_pylist()
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if row > start and held + size > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def fields(ddl: str) -> list[StructField]:
    return list(_parse_datatype_string(ddl).fields)


def add_columns(df: DataFrame, source: str, ddl: str,
                prepare: Callable[[], Callable[[pa.Array, pa.RecordBatch], list[pa.Array]]]) -> DataFrame:
    """Append columns computed from one text or binary column.

    ``prepare`` runs once in each task and gives the function that turns a
    slice of the column, and the rows it belongs to, into the new columns in the order of ``ddl``.  A new
    column takes the place of an old one of the same name, whatever its case.
    """
    new = fields(ddl)
    taken = {f.name.lower() for f in new}
    kept = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in taken]
    schema = StructType([df.schema.fields[i] for i in kept] + new)
    at = [c.lower() for c in df.columns].index(source.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = prepare()
        for batch in batches:
            for part in slices(batch, at):
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in kept] + step(part.column(at), part),
                    names=schema.names)

    return df.mapInArrow(run, schema)
