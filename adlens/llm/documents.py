"""Run a Python function over every document inside Spark tasks, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

ROWS_AT_ONCE = 1_000  # whose results a task holds as Python objects


def map_rows(table: DataFrame, start: Callable[[], Callable], schema: pa.Schema) -> DataFrame:
    """Call a function with the values of each row and return its tuples as rows of ``schema``.

    ``start`` runs once in each task and returns that function, so that what a task needs
    (a tokenizer, a lookup table) is loaded there once and not for every row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = start()
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, len(b), ROWS_AT_ONCE)):
            rows = [each(*row) for row in zip(*(c.to_pylist() for c in batch.columns))]
            if rows:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return table.mapInArrow(run, from_arrow_schema(schema))


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that most operators read; a null text is an empty one."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted rows into tables that hold all neighbouring rows with the same first column."""
    held = None
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]).combine_chunks() if held else rows
        keys = rows.column(0).to_numpy()
        last = len(keys) - int((keys[::-1] != keys[-1]).argmax()) if keys[0] != keys[-1] else 0
        if last:
            yield rows.slice(0, last)
        held = rows.slice(last)
    if held:
        yield held


BLOCK_CHARACTERS = 4_000_000


def blocks(items: DataFrame, characters: int = BLOCK_CHARACTERS) -> Iterator[list[tuple]]:
    """Rows of an id and a text in blocks of bounded size, so that each can be sent to every task; at least one."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append(tuple(row))
        size += len(row[1])
        if size >= characters:
            yield block
            block, size = [], 0
    yield block
