"""Tables on Parquet that change in whole steps: keyed upserts, appends and schema conforming.

A table's rows lie in folders that are written once and never changed:
``<table>/load=<id>/<partition>=<value>/``. Which folders count is said by a snapshot, one small
file for all tables of a store. A change writes new folders for the partitions that it touches and
is made visible by writing the next snapshot, so readers see all of it, in every table, or
nothing; a change cut off before that leaves only folders that nobody reads. Rows are written once,
and queries that run meanwhile keep the folders that they began with. Of two writers that started
from one snapshot the second is refused.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What a snapshot says of a table: for each partition folder, the loads that hold its rows.
Folders = dict[str, list[str]]


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _names(spark: SparkSession, path: str) -> list[str]:
    """What lies directly in a folder; nothing when it does not exist."""
    fs, jpath = _hadoop_fs(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(jpath)) if fs.exists(jpath) else []


class ConcurrentWrite(RuntimeError):
    """Raised when another writer has changed the store since a change began."""


class Store:
    """The snapshots of all tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self._pending: dict[str, Folders] | None = None

    def _latest(self) -> tuple[int, dict[str, Folders]]:
        folder = os.path.join(self.root, "snapshots")
        done = [n for n in _names(self.spark, folder) if n.endswith(".json")]
        if not done:
            return 0, {}
        fs, jpath = _hadoop_fs(self.spark, os.path.join(folder, done[-1]))
        stream = fs.open(jpath)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(done[-1].removesuffix(".json")), json.loads(text)

    def folders(self, table: str) -> Folders:
        """The folders of a table as last made visible."""
        return self._latest()[1].get(table, {})

    def change(self, table: str, folders: Folders) -> None:
        """Let these partitions of a table have these folders from now on, or from the end of `one_step`."""
        with self.one_step():
            self._pending.setdefault(table, {}).update(folders)

    @contextmanager
    def one_step(self) -> Iterator[None]:
        """Make all changes inside visible together at the end, and none after an error.

        Inside, tables are read as they were before. Steps may be nested; the outermost counts.
        """
        if self._pending is not None:
            yield
            return
        began, self._pending = self._latest()[0], {}
        try:
            yield
            if self._pending:
                self._publish(began, self._pending)
        finally:
            self._pending = None

    def _publish(self, began: int, changes: dict[str, Folders]) -> None:
        number, tables = self._latest()
        if number == began:
            for table, folders in changes.items():
                now = tables.get(table, {}) | folders
                tables[table] = {part: loads for part, loads in now.items() if loads}
            text = json.dumps(tables, sort_keys=True)
            if self._write_new(os.path.join(self.root, "snapshots", f"{began + 1:012d}.json"), text):
                return
        raise ConcurrentWrite(f"{self.root} has changed since snapshot {began}")

    def _write_new(self, path: str, text: str) -> bool:
        """Write a whole file under a new name at once; False when the name is taken."""
        jvm = self.spark.sparkContext._jvm
        fs, jpath = _hadoop_fs(self.spark, path)
        draft = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}"))
        out = fs.create(draft)
        out.write(text.encode())
        out.close()
        # Unlike FileSystem, FileContext never renames onto a file that exists.
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        no_options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        if fs.exists(jpath):
            fs.delete(draft, False)
            return False
        files.rename(draft, fs.makeQualified(jpath), no_options)
        return True


def _file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Bytes of the data files directly in a folder."""
    fs, jpath = _hadoop_fs(spark, path)
    return [f.getLen() for f in fs.listStatus(jpath) if not f.getPath().getName().startswith(("_", "."))]


def by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows grouped for a write partitioned by ``partition_col``.

    A rebalance on the partition column lets adaptive execution pack small
    partitions together and split large ones to the advisory size, so each
    partition folder gets a few files of a sensible size instead of one small
    file per task, and a hot date is still written by many tasks.
    """
    return df.hint("rebalance", partition_col)


def key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Null-safe equality on every key column: still an equi-join for the planner."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def replace_by_key(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``updates``, plus all of ``updates``.

    A left anti join then a union: the stored rows that are replaced disappear
    whole and incoming rows are taken as they are.
    """
    missing = [k for k in keys if k not in updates.columns]
    if missing:
        raise ValueError(f"key columns missing from the incoming rows: {missing}")
    t = target.alias("t")
    u = updates.select(*keys).alias("u")
    kept = t.join(u, key_match(t, u, keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def _to_pack(loads: dict[str, list[int]], target_bytes: int) -> dict[str, list[int]]:
    """The loads of a partition to write again: none, or all with a file smaller than the target."""
    least = sorted(n for sizes in loads.values() for n in sizes)[:2]
    if len(least) < 2 or sum(least) >= target_bytes:
        return {}
    return {load: sizes for load, sizes in loads.items() if min(sizes, default=0) < target_bytes}


@dataclass
class PartitionedTable:
    """A table of a store, partitioned by ``partition_col``.

    ``partition_of`` computes the partition value of a row from its columns, so callers hand in
    rows without the partition column. ``hidden`` columns are stored but only `read_all` returns
    them. ``check`` gets all rows that are to be stored and raises when they must not be.
    ``follow`` gets the rows of all partitions that a change touches, as they are after it, and
    the values of these partitions as text; what it changes becomes visible in the same step.
    """

    store: Store
    name: str
    schema: T.StructType
    partition_col: str
    partition_of: Column
    hidden: tuple[str, ...] = ()
    check: Callable[[DataFrame], None] | None = None
    follow: Callable[[DataFrame, list[str]], None] | None = None
    _full: T.StructType | None = field(default=None, init=False)

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    @property
    def path(self) -> str:
        return os.path.join(self.store.root, self.name)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in self.hidden]

    @property
    def _stored(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def exists(self) -> bool:
        return bool(self.store.folders(self.name))

    def read(self, with_partition: bool = False) -> DataFrame:
        """The stored rows; an empty frame when there are none."""
        return self.read_all().select(*self.columns, *([self.partition_col] if with_partition else []))

    def read_all(self) -> DataFrame:
        """The stored rows with hidden columns and the partition."""
        return self._read_folders(self.store.folders(self.name))

    def _read_partitions(self, values: Sequence) -> DataFrame:
        """The rows of some partitions; other folders are not even listed."""
        wanted = {self._folder(v) for v in values}
        return self._read_folders({part: loads for part, loads in self.store.folders(self.name).items() if part in wanted})

    def matching(self, rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list]:
        """Stored rows whose key is among `rows`, and the partitions that hold them.

        The partitions are found from the key columns alone; only those are read in full.
        """
        stored = self.read_all().select(*keys, self.partition_col)
        s, u = stored.alias("s"), rows.select(*keys).alias("u")
        # Partition values are few.
        values = [r[0] for r in stored.join(u, key_match(s, u, keys), "left_semi").select(self.partition_col).distinct().collect()]
        return self._read_partitions(values).join(rows.select(*keys), list(keys), "left_semi"), values

    def _read_folders(self, folders: Folders) -> DataFrame:
        if self._full is None:
            self._full = self.spark.createDataFrame([], self.schema).withColumn(self.partition_col, self.partition_of).schema
        full = self._full
        paths = [os.path.join(self.path, f"load={load}", part) for part, loads in folders.items() for load in loads]
        if not paths:
            return self.spark.createDataFrame([], full)
        schema = T.StructType([*full.fields, T.StructField("load", T.StringType())])
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).drop("load")

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        missing = [c for c in self.hidden if c not in rows.columns]
        rows = rows.withColumns({c: F.lit(None).cast(self.schema[c].dataType) for c in missing}) if missing else rows
        return rows.select(*self._stored).withColumn(self.partition_col, self.partition_of)

    def _write(self, rows: DataFrame) -> Folders:
        """Write rows to folders of their own; nobody reads them yet."""
        load = uuid.uuid4().hex
        folder = os.path.join(self.path, f"load={load}")
        by_partition(rows, self.partition_col).write.partitionBy(self.partition_col).parquet(folder)
        return {name: [load] for name in _names(self.spark, folder) if name.startswith(f"{self.partition_col}=")}

    def append(self, rows: DataFrame) -> None:
        """Append rows as they are."""
        new, now = self._write(self._partitioned(rows)), self.store.folders(self.name)
        self._change({part: now.get(part, []) + loads for part, loads in new.items()})

    def overwrite(self, rows: DataFrame, values: Sequence = (), trusted: bool = False) -> None:
        """Replace the partitions that ``rows`` touch, and those of ``values``, with ``rows``.

        Rows that another store has kept are ``trusted`` and not checked.
        """
        if self.check and not trusted:
            self.check(rows)
        gone: Folders = {self._folder(v): [] for v in values}
        self._change(gone | self._write(self._partitioned(rows)))

    def clear_partitions(self, values: Sequence) -> None:
        """Empty partitions without reading them."""
        self._change({self._folder(v): [] for v in values})

    def file_count(self) -> int:
        """How many data files a read of the whole table opens."""
        return sum(len(sizes) for loads in self._sizes().values() for sizes in loads.values())

    def _sizes(self) -> dict[str, dict[str, list[int]]]:
        """Of each partition folder, the file sizes of every load."""
        at = lambda load, part: _file_sizes(self.spark, os.path.join(self.path, f"load={load}", part))
        return {part: {load: at(load, part) for load in loads} for part, loads in self.store.folders(self.name).items()}

    def compact(self, target_bytes: int) -> None:
        """Pack small files until no partition has two that together are smaller than `target_bytes`.

        Rows stay as they are, repeats included. Only loads that hold a small file are read and
        written again; the packed files take their place in one step.
        """
        while small := {part: sizes for part, loads in self._sizes().items() if (sizes := _to_pack(loads, target_bytes))}:
            self._pack(small, target_bytes)

    def _pack(self, small: dict[str, dict[str, list[int]]], target_bytes: int) -> None:
        """Write these loads of each partition again, as fewer files."""
        now, pieces, total = self.store.folders(self.name), [], 0
        for part, loads in small.items():
            sizes = [n for files in loads.values() for n in files]
            # At least one file fewer each time, so packing ends however well the rows compress.
            files = max(1, min(sum(sizes) // target_bytes, len(sizes) - 1))
            pieces.append((part, total, files))
            total += files
        rows = self._read_folders({part: list(loads) for part, loads in small.items()})
        folder = F.regexp_extract("_metadata.file_path", "/([^/]+)/[^/]+$", 1)
        plan = self.spark.createDataFrame(pieces, "_folder string, _first int, _files int")
        # The id counts the rows of a file split, so a task that runs again deals them alike.
        dealt = rows.withColumns({"_folder": folder, "_row": F.monotonically_increasing_id()}).join(plan, "_folder")
        piece = (F.col("_first") + F.col("_row") % F.col("_files")).cast("int")
        packed = dealt.repartitionById(total, piece).drop("_folder", "_row", "_first", "_files")
        load = uuid.uuid4().hex
        packed.write.partitionBy(self.partition_col).parquet(os.path.join(self.path, f"load={load}"))
        self.store.change(self.name, {part: [x for x in now[part] if x not in loads] + [load] for part, loads in small.items()})

    def _change(self, folders: Folders) -> None:
        with self.store.one_step():
            self.store.change(self.name, folders)
            if self.follow and folders:
                self.follow(self._read_folders(folders), [part.split("=", 1)[1] for part in folders])

    def _folder(self, value) -> str:
        return f"{self.partition_col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

    def upsert(self, updates: DataFrame, keys: Sequence[str], key_fixes_partition: bool, held_in: Sequence | None = None) -> None:
        """Replace stored rows by key and add new ones, writing only touched partitions.

        When the key does not fix the partition (an event whose date changed), the partitions of
        the stored rows being replaced are written too, so a moved row leaves its old partition.
        They are searched for unless ``held_in`` gives them, as `matching` has found them.
        ``updates`` is read several times; persist it when it is dear to compute.
        """
        missing = [k for k in keys if k not in updates.columns]
        if missing:
            raise ValueError(f"key columns missing from the incoming rows: {missing}")
        incoming, p = self._partitioned(updates), self.partition_col
        if self.check:
            self.check(incoming)
        if not self.exists():
            self._change(self._write(incoming))
            return
        if held_in is None:
            held_in = [] if key_fixes_partition else self.matching(incoming, keys)[1]
        # The touched partition values are few; only they are brought to the Spark driver.
        values = list({r[0] for r in incoming.select(p).distinct().collect()} | set(held_in))
        if values:
            old = self._read_partitions(values)
            self._change({self._folder(v): [] for v in values} | self._write(replace_by_key(old, incoming, keys)))


def conform(df: DataFrame, schema: T.StructType, stamp: str | None = "created_at") -> DataFrame:
    """Rows shaped to a table: absent columns become null, values take the table's types.

    ``stamp`` names a column set to the write time.
    """
    cols = []
    for f in schema.fields:
        if stamp and f.name == stamp:
            cols.append(F.localtimestamp().cast(f.dataType).alias(f.name))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
