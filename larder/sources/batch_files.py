"""Writes many small partition folders quickly on a local or mounted file system.

Spark's own writer moves every folder into place one after the other, and
Hadoop's local file system starts a process for each new file and folder to set
its permissions.  Stores of many small batches spend nearly all their time on that.
Here Spark sorts the rows by folder, and each task writes its files in place.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import ensure_local_dir, local_fs_path

# Characters that Spark writes as %XX in the names of partition folders.
_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
# Rows that a task gathers before it writes them as a row group.
ROW_GROUP_ROWS = 200_000


def folder_name(column: str, value: object) -> str:
    """Name of the folder that holds the rows with ``value``, as Spark names it."""
    text = "" if value is None else str(value)
    return f"{column}={_ESCAPED.sub(lambda m: f'%{ord(m[0]):02X}', text) or '__HIVE_DEFAULT_PARTITION__'}"


def _runs(batches: Iterable, place: Sequence[str]) -> Iterator[tuple]:
    """Neighbouring rows of one file, without the columns of their place, each run after that place."""
    import numpy as np
    for rows in batches:
        if not rows.num_rows:
            continue
        payload = rows.select([c for c in rows.schema.names if c not in place])
        edge = np.zeros(rows.num_rows - 1, dtype=bool)
        for name in place:
            codes = rows.column(name).dictionary_encode(null_encoding="encode").indices.to_numpy()
            edge |= codes[1:] != codes[:-1]
        for start, end in pairwise([0, *(np.flatnonzero(edge) + 1).tolist(), rows.num_rows]):
            yield tuple(rows.column(c)[start].as_py() for c in place), payload.slice(start, end - start)


def _row_groups(runs: Iterable[tuple]) -> Iterator[list]:
    held, size = [], 0
    for _, rows in runs:
        held.append(rows)
        size += rows.num_rows
        if size >= ROW_GROUP_ROWS:
            yield held
            held, size = [], 0
    if held:
        yield held


def add_files(rows: DataFrame, root: str, folders: Sequence[str], part: str) -> None:
    """Add ``rows`` to the partition folders under ``root``, which all machines reach by that local path.

    Rows of one folder and one number ``part`` make up a file; they must lie
    together in a partition.  A file appears under its name once it is whole, and a
    repeated task writes the same names, so its rows are there once.
    """
    place, write, base = [*folders, part], uuid.uuid4().hex, local_fs_path(root)

    def write_files(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq
        attempt, written = TaskContext.get().taskAttemptId(), 0
        for values, runs in groupby(_runs(batches, place), key=itemgetter(0)):
            folder = os.path.join(base, *map(folder_name, folders, values))
            os.makedirs(folder, exist_ok=True)
            nulls = sum(1 << i for i, value in enumerate(values) if value is None)  # null and "" share a folder
            name = f"part-{values[-1]:05d}-{nulls}-{write}.parquet"
            unfinished, writer = f"{folder}/.{name}.{attempt}", None
            for group in _row_groups(runs):
                table = pa.Table.from_batches(group)
                writer = writer or pq.ParquetWriter(unfinished, table.schema, store_schema=False)
                writer.write_table(table, row_group_size=ROW_GROUP_ROWS)
            writer.close()
            os.replace(unfinished, f"{folder}/{name}")
            written += 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([written], pa.int64())})

    ensure_local_dir(root)
    rows.mapInArrow(write_files, "files long").agg(F.sum("files")).collect()
