"""Running a NumPy or Python function over one column, Arrow batch by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quiver.session import shared_root, ship_package

ARGUMENT = "__argument"
#: Rows that a function gets at once.
ROWS = 1000


def map_column(
    df: DataFrame, column: str, fn: Callable[[pa.Array], list[pa.Array]], fields: str, keep: Sequence[str] = ()
) -> DataFrame:
    """The columns ``keep`` of every row, followed by the new ``fields`` that ``fn`` derives from ``column``.

    ``fn`` gets the column for ``ROWS`` rows at most and returns one array of that length per new field.
    A new field replaces a kept column of the same name. Rows are neither dropped nor reordered.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(fields)
    kept = [c for c in keep if c not in new.names]
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{column}`").alias(ARGUMENT))
    schema = StructType([*(StructField(f.name, f.dataType) for f in source.schema.fields[:-1]), *new.fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                some = batch.slice(start, ROWS)
                arrays = [some.column(i) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*arrays, *fn(some.column(len(kept)))], names=names)

    return source.mapInArrow(run, schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, computed once and stored in the shared folder, so that lost executors lose nothing."""
    shared_root(df.sparkSession)
    return df.checkpoint()
