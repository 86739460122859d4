"""The Parquet price store: a raw layer of batches and a curated layer of snapshots.

Layout under ``root``::

    ledger/part-*.parquet
    raw/table_name=<t>/year=<YYYY>/month=<M>/batch_id=<id>/part-*.parquet
    curated/table_name=<t>/slice=<n>/part-*.parquet

A batch lands whole in the year and month of its newest ``fetched_at``, so
the Hive partitions hold fetch time (a ``date`` filter prunes no partition;
row-group statistics do that work).  Rewriting a batch replaces only that
batch's folder (dynamic partition overwrite).  The curated layer is always
rebuilt from raw, so a torn overwrite can be repaired by compacting again.

A curated snapshot is split into slices by the quarter of the period.  New
batches mostly bring recent periods, so merging them rewrites a slice or two
and leaves the rest of the history untouched.
"""

from __future__ import annotations

import datetime as _dt
from typing import Iterable, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import catalog
from larder.functions.parsing import utc_wall_clock
from larder.operators.sketches import profile_columns
from larder.operators.transforms import sort_observations
from larder.session import is_local_path
from larder.sources import fs
from larder.sources.batch_files import add_files, folder_name
from larder.sources.ledger import KEY, BatchLedger

# Long observation layout shared by all series tables.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("batch_id", T.StringType()),
])
SERIES_LAYOUT = [f.name for f in OBSERVATION_SCHEMA.fields]


# Folder levels of the raw layer.
BATCH_FOLDERS = ("table_name", "year", "month", "batch_id")
# Rows per written file of one batch; larger batches are split over tasks.
ROWS_PER_BATCH_FILE = 200_000
# Slices of a curated snapshot.  Quarters take turns, so slices are of like size.
SNAPSHOT_SLICES = 8


def batch_id_for(table: str, fetched_at: _dt.datetime, seq: int = 0) -> str:
    """Time-ordered batch identifier ``YYYYMMDDTHH00Z-<table>-<nnn>``."""
    ts = fetched_at.astimezone(_dt.timezone.utc) if fetched_at.tzinfo else fetched_at
    return f"{ts:%Y%m%dT%H}00Z-{table}-{seq:03d}"


def _utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def snapshot_slice(columns: Iterable[str]) -> Column:
    """Number of the slice that a curated row belongs to; rows without a period are in slice 0."""
    if "date" not in columns:
        return F.lit(0)
    day = F.to_date("date")
    return F.coalesce(F.pmod(F.year(day) * 4 + F.quarter(day), F.lit(SNAPSHOT_SLICES)), F.lit(0))


class Store:
    """Raw and curated Parquet layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_root = f"{self.root}/raw"
        self.curated_root = f"{self.root}/curated"
        self.ledger = BatchLedger(spark, f"{self.root}/ledger")

    # ----------------------------------------------------------------- paths
    def raw_path(self, table: str) -> str:
        return f"{self.raw_root}/table_name={table}"

    def curated_path(self, table: str) -> str:
        return f"{self.curated_root}/table_name={table}"

    def raw_tables(self) -> list[str]:
        return [unquote(d.split("=", 1)[1]) for d in fs.list_dirs(self.spark, self.raw_root)
                if d.startswith("table_name=")]

    def curated_tables(self) -> list[str]:
        return [unquote(d.split("=", 1)[1])
                for d in fs.list_dirs(self.spark, self.curated_root)
                if d.startswith("table_name=")]

    def has_raw(self, table: str) -> bool:
        return fs.has_data_files(self.spark, self.raw_path(table))

    def has_curated(self, table: str) -> bool:
        return fs.has_data_files(self.spark, self.curated_path(table))

    # ----------------------------------------------------------------- write
    def write_batches(self, df: DataFrame, now: _dt.datetime | None = None,
                      sort_by: Sequence[str] = (),
                      add: bool = False) -> None:
        """Append every batch of ``df`` (columns ``table_name`` and ``batch_id``).

        Each batch lands whole under the year and month of its greatest
        non-null ``fetched_at``, or of ``now`` when it has none.  A batch that is written
        again stays where the ledger says it was stored first, so one copy is left.  With ``add``,
        rows join those of the same batch that were written before, for batches
        that arrive in parts; else they replace them.  Files are
        sorted by ``sort_by``, nulls last, so that filters on it skip row groups.  Payload
        columns named ``year`` or ``month`` are rejected, since partition
        columns would silently replace them.
        """
        for reserved in ("year", "month"):
            if reserved in df.columns:
                raise ValueError(f"batch column {reserved!r} is reserved for the store")
        for needed in ("table_name", "batch_id"):
            if needed not in df.columns:
                raise ValueError(f"batches need a {needed!r} column")
        now_lit = F.lit(now or _utc_now()).cast("timestamp")
        newest = F.max("fetched_at") if "fetched_at" in df.columns else F.lit(None)
        stamp = utc_wall_clock(F.coalesce("newest_fetch", now_lit))
        found = (df.groupBy("table_name", "batch_id")
                   .agg(newest.cast("timestamp").alias("newest_fetch"), F.count(F.lit(1)).alias("rows"), *profile_columns(df.columns))
                   .withColumns({"year": F.year(stamp), "month": F.month(stamp)}))
        self._adopt_unlisted()
        files = F.ceil(F.col("rows") / F.lit(ROWS_PER_BATCH_FILE)).cast("int")
        stamps = self.ledger.add(found, part=add).select("table_name", "batch_id", "year", "month", files.alias("__files"))
        out = df.join(stamps, ["table_name", "batch_id"])
        payload = [c for c in df.columns if c not in ("table_name", "batch_id")]
        salt = F.pmod(F.xxhash64(*payload), F.col("__files")).cast("int")
        out = out.select(*payload, *BATCH_FOLDERS, salt.alias("__salt"))
        again = None if add else self.ledger.rewritten()
        if again is not None and not again.isEmpty():
            self._write_folders(out.join(again, [*KEY], "left_semi"), "overwrite", sort_by)
            out = out.join(again, [*KEY], "left_anti")
        self.add_placed(out, sort_by)

    def add_placed(self, out: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Add rows that carry the year and month of their batch, without a look at the ledger."""
        if "__salt" not in out.columns:
            out = out.withColumn("__salt", F.lit(0))
        if is_local_path(self.raw_root):
            add_files(self._dealt(out, sort_by), self.raw_root, BATCH_FOLDERS, "__salt")
        else:
            self._write_folders(out, "append", sort_by)

    def _dealt(self, out: DataFrame, sort_by: Sequence[str]) -> DataFrame:
        """Rows of batches with each file's rows together, sorted.

        A batch goes to as many tasks as its size needs (a hot batch is split by
        a row hash); many small batches spread over all tasks.  An explicit
        partition count keeps adaptive execution from coalescing the write
        into a few tasks that would each create thousands of folders.
        """
        place = [*BATCH_FOLDERS, "__salt"]
        return sort_observations(out.repartition(self._write_tasks(), *place), [*place, *sort_by])

    def _write_folders(self, out: DataFrame, mode: str, sort_by: Sequence[str]) -> None:
        """Write batches by Spark's own writer, which can replace the folders of earlier writes."""
        (self._dealt(out, sort_by).drop("__salt").write.mode(mode).option("partitionOverwriteMode", "dynamic")
             .partitionBy(*BATCH_FOLDERS).parquet(self.raw_root))

    def _adopt_unlisted(self) -> None:
        """Start the ledger from the raw files where a store has batches but no ledger yet."""
        if fs.exists(self.spark, self.ledger.path) or not fs.has_data_files(self.spark, self.raw_root):
            return
        raw = self.scan_all()
        self.ledger.add(raw.groupBy("table_name", "batch_id", "year", "month").agg(
            F.max("fetched_at").alias("newest_fetch"), F.count(F.lit(1)).alias("rows"), *profile_columns(raw.columns)))

    def batches(self) -> DataFrame:
        """Every raw batch with its year, month, rows and newest fetch, from the ledger alone."""
        self._adopt_unlisted()
        return self.ledger.batches()

    def newest_batches(self, n: int = 1) -> dict[str, list[str]]:
        """The ``n`` newest (greatest) batch ids of every table, newest first."""
        place = F.row_number().over(Window.partitionBy("table_name").orderBy(F.desc("batch_id")))
        found: dict[str, list[str]] = {}
        for r in self.batches().withColumn("place", place).where(F.col("place") <= n).orderBy("table_name", "place").collect():
            found.setdefault(r["table_name"], []).append(r["batch_id"])
        return found

    def _write_tasks(self) -> int:
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                   self.spark.sparkContext.defaultParallelism)

    def write_batch(self, df: DataFrame, table: str, batch_id: str,
                    now: _dt.datetime | None = None, sort_by: Sequence[str] = ()) -> None:
        """Append one batch of ``table``; the frame may not carry store columns."""
        for reserved in catalog.STORE_COLUMNS:
            if reserved in df.columns:
                raise ValueError(f"batch column {reserved!r} is reserved for the store")
        if "table_name" in df.columns:
            df = df.drop("table_name")
        self.write_batches(df.withColumn("table_name", F.lit(table))
                             .withColumn("batch_id", F.lit(batch_id)), now=now, sort_by=sort_by)

    def write_curated(self, df: DataFrame, table: str | None = None, whole: bool = True) -> None:
        """Replace the curated snapshot of each table present in ``df``.

        With ``table`` given, ``df`` is that one table's rows.  Unless
        ``whole``, only the slices with rows in ``df`` are replaced.  Raw
        partition columns are not carried into curated files.  Adaptive
        execution splits large slices over tasks and files, and joins small ones.
        """
        df = df.drop("year", "month")
        if table is not None:
            df = df.drop("table_name").withColumn("table_name", F.lit(table))
        df = df.withColumn("slice", snapshot_slice(df.columns))
        filled = Observation()
        place = F.concat_ws("/", "table_name", "slice")
        (df.hint("rebalance", "table_name", "slice").observe(filled, F.array_join(F.collect_set(place), ",").alias("places"))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("table_name", "slice").parquet(self.curated_root))
        if whole:
            places = {p for p in (filled.get["places"] or "").split(",") if p}
            self._empty_slices({p.split("/")[0] for p in places} | ({table} if table else set()), places, df)

    def _empty_slices(self, tables: set[str], filled: set[str], like: DataFrame) -> None:
        """Clear the slices of ``tables`` that an earlier snapshot filled and the new one doesn't."""
        nothing = self.spark.createDataFrame([], like.drop("table_name", "slice").schema)
        for table in sorted(tables):
            for folder in fs.list_dirs(self.spark, self.curated_path(table)):
                if folder.startswith("slice=") and f"{table}/{folder[6:]}" not in filled:
                    nothing.write.mode("overwrite").parquet(f"{self.curated_path(table)}/{folder}")

    def slices_around(self, rows: DataFrame) -> DataFrame | None:
        """Curated rows of the slices that ``rows`` fall into; None without any snapshot.

        The slices are looked up first (a few per table), so that Spark lists
        and reads no others.
        """
        if not fs.has_data_files(self.spark, self.curated_root):
            return None
        touched: dict[str, list[int]] = {}
        for r in rows.select("table_name", snapshot_slice(rows.columns).alias("slice")).distinct().collect():
            touched.setdefault(r["table_name"], []).append(r["slice"])
        inside = F.lit(False)
        for table, slices in sorted(touched.items()):
            inside |= (F.col("table_name") == table) & F.col("slice").isin(sorted(slices))
        return self.spark.read.parquet(self.curated_root).where(inside).drop("slice")

    # ------------------------------------------------------------------ read
    def read_raw(self) -> DataFrame:
        """The raw layer without a look at every file's columns, for batches of one layout."""
        return _placed(_open_files(self.spark, self.raw_root))

    def _read(self, path: str) -> DataFrame | None:
        try:
            df = _placed(_open_files(self.spark, path, mergeSchema="true"))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return None
            raise
        except Exception as e:  # incompatible column types between batches
            if "CANNOT_MERGE" not in str(e) and "merge" not in str(e).lower():
                raise
            df = _read_drifted(self.spark, path)
        return df

    def scan_raw(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """Every raw batch of ``table``, columns aligned by name.

        Columns missing from a batch are NULL; ``year``, ``month`` and
        ``batch_id`` come from the partition path.  With ``schema``, columns
        are cast to it (text numbers back to doubles, for instance).
        Returns None when the table has no files.
        """
        return self._aligned(self._read(self.raw_path(table)), schema)

    def _aligned(self, df: DataFrame | None, schema: T.StructType | None) -> DataFrame | None:
        if df is None:
            return None
        df = df.withColumn("year", F.col("year").cast("int")).withColumn(
            "month", F.col("month").cast("int")).withColumn(
            "batch_id", F.col("batch_id").cast("string"))
        if "table_name" in df.columns:
            df = df.withColumn("table_name", F.col("table_name").cast("string"))
        if schema is not None:
            df = conform(df, schema, keep=("year", "month"))
        return df

    def scan_all(self, schema: T.StructType | None = OBSERVATION_SCHEMA) -> DataFrame | None:
        """Every raw batch of every table, aligned by name as in :meth:`scan_raw`."""
        df = self._read(self.raw_root)
        if df is None:
            return None
        df = (df.withColumn("year", F.col("year").cast("int"))
                .withColumn("month", F.col("month").cast("int"))
                .withColumn("batch_id", F.col("batch_id").cast("string"))
                .withColumn("table_name", F.col("table_name").cast("string")))
        return conform(df, schema, keep=("year", "month")) if schema is not None else df

    def batch_ids(self, table: str) -> list[str]:
        """Batch identifiers of ``table``, oldest first, from the ledger."""
        return sorted(r["batch_id"] for r in self.batches().where(F.col("table_name") == table).select("batch_id").collect())

    def scan_batch(self, table: str, batch_id: str,
                   schema: T.StructType | None = None) -> DataFrame | None:
        """One batch, read from its own folder; None when the store doesn't have it."""
        place = self.batches().where((F.col("table_name") == table) & (F.col("batch_id") == batch_id)).first()
        if place is None:
            return None
        path = f"{self.raw_path(table)}/year={place['year']}/month={place['month']}/{folder_name('batch_id', batch_id)}"
        return self._aligned(self._read(path), schema)

    def scan_latest_batch(self, table: str,
                          schema: T.StructType | None = None) -> DataFrame | None:
        """Only the newest batch (greatest time-ordered batch_id) of ``table``.

        The ledger names the batch, and only its folder is read.
        """
        newest = self.newest_batches().get(table)
        return self.scan_batch(table, newest[0], schema) if newest else None

    def read_curated(self, table: str) -> DataFrame | None:
        if not self.has_curated(table):
            return None
        df = self.spark.read.option("basePath", self.curated_root).parquet(
            self.curated_path(table)).drop("slice")
        df = df.withColumn("table_name", F.col("table_name").cast("string"))
        if all(c in df.columns for c in SERIES_LAYOUT):
            rest = [c for c in df.columns if c not in SERIES_LAYOUT]
            return df.select(*SERIES_LAYOUT, *rest)
        return df.drop("table_name")

    def resolve(self, table: str, layer: str = "curated",
                schema: T.StructType | None = None) -> DataFrame | None:
        """The curated snapshot when asked for and present, else the raw rows.

        Unknown tables raise ``KeyError``; a table with no files gives None.
        """
        catalog.contract(table)
        if layer not in ("curated", "raw"):
            raise ValueError("layer is 'curated' or 'raw'")
        if layer == "curated":
            cur = self.read_curated(table)
            if cur is not None:
                return cur
        return self.scan_raw(table, schema)

    # ------------------------------------------------------------- SQL side
    def register_views(self, tables: Iterable[str] | None = None,
                       layer: str = "curated") -> list[str]:
        """Register each table with data as a temp view; returns the names registered."""
        names = sorted(set(self.raw_tables()) | set(self.curated_tables())) \
            if tables is None else list(tables)
        done = []
        for t in names:
            if not catalog.is_known(t):
                continue
            df = self.resolve(t, layer)
            if df is not None:
                df.createOrReplaceTempView(t)
                done.append(t)
        return done

    def sql(self, query: str, args: dict | None = None) -> DataFrame:
        """Run ``query`` in Spark's dialect; ``args`` bind as named parameters."""
        return self.spark.sql(query, args=args or None)

    def register_derived_views(self, views: dict[str, tuple[str, Sequence[str]]]) -> list[str]:
        """Register named cross-table views, skipping any whose base table is missing.

        ``views`` maps a view name to ``(sql_text, base_tables)``.
        """
        present = {t.name for t in self.spark.catalog.listTables() if t.isTemporary}
        done = []
        for name, (text, bases) in views.items():
            if all(b in present for b in bases):
                self.spark.sql(text).createOrReplaceTempView(name)
                done.append(name)
        return done

    def load(self, table: str, *, symbol=None, series_id=None, metric=None, item=None,
             start=None, end=None, columns: Sequence[str] | None = None,
             limit: int | None = None, layer: str = "curated", **equals) -> DataFrame:
        """Filtered read of one table.

        Filters combine with AND: ``symbol`` and ``series_id`` match a value or
        a list (an empty list matches nothing); ``metric``, ``item`` and any
        extra keyword match by equality; ``start`` and ``end`` bound the
        table's date column inclusively (NULL dates never match).  Values are
        bound as literals, never pasted into SQL text.  ``limit=0`` gives no
        rows.  An unknown table raises ``KeyError``; no files gives zero rows.
        """
        spec = catalog.contract(table)
        df = self.resolve(table, layer)
        if df is None:
            return self.spark.createDataFrame([], T.StructType(
                [T.StructField(c, T.StringType()) for c in (columns or ["series_id"])]))
        conds: list[Column] = []

        def match(col: str, v):
            if isinstance(v, (list, tuple, set)):
                vals = list(v)
                return F.col(col).isin(vals) if vals else F.lit(False)
            return F.col(col) == F.lit(v)

        for col, v in (("symbol", symbol), ("series_id", series_id)):
            if v is not None:
                conds.append(match(col, v))
        for col, v in (("metric", metric), ("item", item), *equals.items()):
            if v is not None:
                conds.append(F.col(col) == F.lit(v))
        date_col = spec.date_col or "date"
        if start is not None:
            conds.append(F.col(date_col) >= F.lit(start).cast("date"))
        if end is not None:
            conds.append(F.col(date_col) <= F.lit(end).cast("date"))
        for c in conds:
            df = df.where(c)
        if columns:
            df = df.select(*columns)
        if limit is not None:
            df = df.limit(max(int(limit), 0))
        return df

    def describe(self, table: str, layer: str = "curated") -> DataFrame:
        """Column names and types of a registered table, in order, from position 1."""
        catalog.contract(table)
        df = self.resolve(table, layer)
        if df is None:
            raise KeyError(f"table {table!r} has no data")
        rows = [(i, f.name, f.dataType.simpleString())
                for i, f in enumerate(df.schema.fields, start=1)]
        return self.spark.createDataFrame(
            rows, "position int, column_name string, data_type string")


def conform(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types; absent ones are NULL.

    Text that does not parse as the target type becomes NULL.
    """
    cols = []
    present = set(df.columns)
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    extra = [F.col(c) for c in keep if c in present and c not in schema.fieldNames()]
    return df.select(*cols, *extra)


def _open_files(spark: SparkSession, *paths: str, schema: T.StructType | None = None, **options: str) -> DataFrame:
    """The rows of the Parquet files at or below ``paths``, without the columns that their folders name.

    Spark can read those columns from the folders itself, but that takes time that grows
    with the square of the number of folders: minutes for a hundred thousand batches.
    """
    reader = spark.read.options(recursiveFileLookup="true", **options)
    with fs.listing_many(spark):
        return (reader if schema is None else reader.schema(schema)).parquet(*paths)


def _folder_value(level: int) -> Column:
    """Value in the name of the folder that lies ``level`` levels above a row's file."""
    path = F.col("_metadata.file_path")
    name = F.substring_index(F.substring_index(path, "/", -level - 1), "/", 1)
    value = F.substr(name, F.instr(name, "=") + 1)

    def decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    # The folder's name has special characters as %XX, and its path as a URI has them so once more.
    value = F.when(F.contains(value, F.lit("%")), decode(decode(value))).otherwise(value)
    return F.when(value != "__HIVE_DEFAULT_PARTITION__", value)


def _placed(files: DataFrame) -> DataFrame:
    """Rows of raw files with table, year, month and batch from their folders; filters on these skip files."""
    levels = range(len(BATCH_FOLDERS), 0, -1)
    return files.select(*[c for c in files.columns if c not in BATCH_FOLDERS], *[
        _folder_value(level).cast("int" if name in ("year", "month") else "string").alias(name)
        for name, level in zip(BATCH_FOLDERS, levels)])


def _read_drifted(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder whose files disagree on column types.

    Footers are read in parallel on the executors, which group the files by
    schema.  The largest group is read as the folder without the files of the
    others, which are read by their names; the groups are then aligned by name.
    Columns whose type differs between groups are read as text, to be cast by the caller.
    """
    files = _open_files(spark, path).inputFiles()
    listing = spark.createDataFrame([(f,) for f in files], "path string")

    def footers(batches):
        import pandas as pd
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs
        for b in batches:
            out = []
            for p in b["path"]:
                if p.startswith("file:"):
                    filesystem, inner = pafs.LocalFileSystem(), "/" + p[5:].lstrip("/")
                else:
                    filesystem, inner = pafs.FileSystem.from_uri(p)
                schema = pq.read_schema(inner, filesystem=filesystem)
                out.append(",".join(f"{n}:{t}" for n, t in zip(schema.names, schema.types)))
            yield pd.DataFrame({"path": b["path"], "signature": out})

    n = max(1, min(len(files) // 64, spark.sparkContext.defaultParallelism * 4))
    signed = listing.repartition(n).mapInPandas(footers, "path string, signature string").persist()
    most = signed.groupBy("signature").agg(F.count("path").alias("files"), F.min("path").alias("path")).orderBy(F.desc("files")).first()
    rare = signed.where(F.col("signature") != most["signature"]).groupBy("signature").agg(F.collect_list("path").alias("paths")).collect()
    signed.unpersist()
    frames = [_placed(_open_files(spark, *r["paths"])) for r in rare]
    whole = _open_files(spark, path, schema=_open_files(spark, most["path"]).schema)
    # Spark gives a local file's path with one slash in its metadata, and with three in a listing.
    names = [name.replace("file:///", "file:/") for r in rare for name in r["paths"]]
    frames.insert(0, _placed(whole.where(~F.col("_metadata.file_path").isin(names))))
    types: dict[str, set] = {}
    for f in frames:
        for fld in f.schema.fields:
            types.setdefault(fld.name, set()).add(fld.dataType.simpleString())
    mixed = {c for c, ts in types.items() if len(ts) > 1}
    out = None
    for f in frames:
        f = f.select(*[F.col(c).cast("string").alias(c) if c in mixed else F.col(c)
                       for c in f.columns])
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out
