"""Columns that Python derives from texts, a bounded stretch of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Bytes of text that a worker handles at once, unless one text is longer.
STRETCH = 1 << 22


def append_columns(df: DataFrame, text: Column, others: list[Column], fields: str, compute: Callable,
                   stretch: int = STRETCH) -> DataFrame:
    """``df`` with the columns of ``fields``, which replace columns of the same name.

    ``compute`` takes the texts as UTF-8 bytes (None for null) and the values of
    the ``others``, each as a list, and returns one list for each field.  Rows go to it in
    stretches, and each result leaves the worker at once, so memory depends
    neither on the size of Spark's batches nor on the length of other texts.
    """
    made = T._parse_datatype_string(fields)
    kept = [c for c in df.columns if c not in made.names]
    free = "_" * (1 + max(map(len, df.columns)))  # no column's name starts with it
    inputs = [x.alias(f"{free}{i}") for i, x in enumerate([text.cast("string").cast("binary"), *others])]
    types = [to_arrow_type(f.dataType) for f in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            upto = pc.fill_null(pc.binary_length(batch.column(len(kept))), 0).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64)
            start, before = 0, 0
            while start < batch.num_rows:
                stop = max(start + 1, int(np.searchsorted(upto, before + stretch, side="right")))
                part = batch.slice(start, stop - start)
                results = compute(*[c.to_pylist() for c in part.columns[len(kept):]])
                new = [pa.array(x, t) for x, t in zip(results, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *new], names=[*kept, *made.names])
                start, before = stop, upto[stop - 1]

    held = df.select(*[F.col(f"`{c}`") for c in kept], *inputs)
    return held.mapInArrow(run, T.StructType([*[df.schema[c] for c in kept], *made.fields]))
