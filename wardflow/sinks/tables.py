"""Parquet tables with guarded, partition-scoped loads.

Plain Parquet has no ``DELETE`` or ``UPDATE``, and overwriting a path from a
plan that reads it destroys the data.  Every load here therefore runs in two
phases:

1. **Stage.**  The new contents of every affected partition are written by the
   executors to a hidden folder inside the table (``_staging-<run>``).  A
   failure here leaves the table untouched; the staging folder is removed.
2. **Publish.**  The driver notes all moves in a journal (``_swap-<run>``), moves
   the affected old partitions to a hidden ``_trash-<run>`` folder and the staged
   partitions into place, and removes the journal.  If a move fails, the moves
   already done are undone.  If the driver is killed meanwhile, the next
   :class:`ParquetTable` that reads or loads the table undoes them from the journal.

Readers skip folders whose name starts with ``_``.  A :class:`ParquetTable` belongs
to the table's only writer; others read the folder with ``spark.read`` and may
briefly see a partition missing.  Folders that a killed run left behind are hidden
and never removed here.

Partition values are parsed from folder names (``census_date=2024-06-11``,
``__HIVE_DEFAULT_PARTITION__`` for NULL) so that the scope of a load can be
decided on the driver from metadata alone, without scanning data.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow import schemas

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PartitionValues = dict[str, object]


class _FileSystem:
    """The Hadoop file system of a path, as seen by the Spark driver."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(path).getFileSystem(conf)

    def path(self, p: str):
        return self._Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def children(self, p: str) -> list[tuple[str, bool]]:
        if not self.exists(p):
            return []
        return [(s.getPath().getName(), bool(s.isDirectory())) for s in self.fs.listStatus(self.path(p))]

    def move(self, src: str, dst: str) -> None:
        parent = self.path(dst).getParent()
        if parent is not None and not self.fs.exists(parent):
            self.fs.mkdirs(parent)
        if not self.fs.rename(self.path(src), self.path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def remove(self, p: str) -> None:
        if self.exists(p):
            self.fs.delete(self.path(p), True)

    def write(self, p: str, text: str) -> None:
        """Writes a small file that appears as a whole."""
        out = self.fs.create(self.path(f"{p}.part"))
        out.write(bytearray(text.encode()))
        out.close()
        self.move(f"{p}.part", p)

    def text(self, p: str) -> str:
        source = self.fs.open(self.path(p))
        try:
            return bytes(source.readAllBytes()).decode()
        finally:
            source.close()


def _parse(value: str, dtype: T.DataType) -> object:
    if value == NULL_PARTITION:
        return None
    text = unquote(value)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return int(text)
    if isinstance(dtype, T.DateType):
        return dt.date.fromisoformat(text)
    return text


class ParquetTable:
    """A Parquet table at ``path`` with a fixed schema and partition columns; each file is in the order of ``sort_by``."""

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schemas.schema(schema_ddl)
        self.columns = [f.name for f in self.schema.fields]
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self._types = {f.name: f.dataType for f in self.schema.fields}

    # ------------------------------------------------------------------ read
    def _has_data(self) -> bool:
        fs = _FileSystem(self.spark, self.path)
        return any(not name.startswith(("_", ".")) for name, _ in fs.children(self.path))

    def read(self) -> DataFrame:
        """The table's rows in declared column order (empty if never loaded)."""
        self.recover()
        if not self._has_data():
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(self.path)
        return df.select(*self.columns)

    def _rows_of(self, folders: list[str]) -> DataFrame:
        """The rows of some partitions, read in one scan of their folders."""
        if not self.partition_by:
            return self.read()
        source = self.spark.read.schema(self.schema).option("basePath", self.path)
        return source.parquet(*[f"{self.path}/{rel}" for rel in folders]).select(*self.columns)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Binds ``rows`` to the table schema by column name, casting each column."""
        missing = [c for c in self.columns if c not in rows.columns]
        if missing:
            raise ValueError(f"rows lack table columns: {missing}")
        return rows.select(*[F.col(c).cast(self._types[c]).alias(c) for c in self.columns])

    def partitions(self) -> list[tuple[str, PartitionValues]]:
        """Existing partitions as (relative folder, values), from the folder listing."""
        fs = _FileSystem(self.spark, self.path)
        found: list[tuple[str, PartitionValues]] = []

        def walk(rel: str, depth: int, values: PartitionValues) -> None:
            if depth == len(self.partition_by):
                found.append((rel, dict(values)))
                return
            col = self.partition_by[depth]
            base = f"{self.path}/{rel}" if rel else self.path
            for name, is_dir in fs.children(base):
                if not is_dir or not name.startswith(f"{col}="):
                    continue
                values[col] = _parse(name.split("=", 1)[1], self._types[col])
                walk(f"{rel}/{name}" if rel else name, depth + 1, values)
            values.pop(col, None)

        if self.partition_by:
            walk("", 0, {})
        return found

    # ----------------------------------------------------------------- write
    def load(
        self,
        rows: DataFrame | None,
        drop: Callable[[PartitionValues], bool] | None = None,
        rewrite: Iterable[tuple[Callable[[PartitionValues], bool], Callable[[DataFrame], DataFrame]]] = (),
    ) -> None:
        """Guarded load of one run.

        ``drop`` selects existing partitions whose rows are removed.  Each
        ``rewrite`` pair selects partitions whose current rows are replaced by
        ``transform(rows)``.  ``rows`` are appended.  Partitions touched by
        ``rows`` keep their old rows unless ``drop`` selects them.  For an
        unpartitioned table ``drop`` is called with ``{}``.
        """
        self.recover()
        run = uuid.uuid4().hex[:12]
        staging = f"{self.path}/_staging-{run}"
        fs = _FileSystem(self.spark, self.path)
        drop = drop or (lambda _values: False)
        rewrite = list(rewrite)

        existing = self.partitions() if self.partition_by else [("", {})] if self._has_data() else []
        replaced = {rel for rel, values in existing if drop(values)}
        parts: list[DataFrame] = [] if rows is None else [self.conform(rows)]
        for test, transform in rewrite:
            chosen = [rel for rel, values in existing if rel not in replaced and test(values)]
            if chosen:
                parts.append(self.conform(transform(self._rows_of(chosen))))
                replaced.update(chosen)
        try:
            staged_df = None
            for p in parts:
                staged_df = p if staged_df is None else staged_df.unionByName(p)
            if staged_df is None:
                staged_df = self.spark.createDataFrame([], self.schema)
            if self.partition_by:  # rows of a partition lie together, so that few tasks write files for it, and many only if it is large
                staged_df = staged_df.repartitionByRange(*self.partition_by, *self.sort_by, F.xxhash64(*self.columns))
            if self.sort_by:  # with the partitions first, so that the writer need not sort again
                staged_df = staged_df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            writer = staged_df.write.mode("errorifexists")
            if self.partition_by:
                writer = writer.partitionBy(*self.partition_by)
            writer.parquet(staging)
        except BaseException:
            fs.remove(staging)
            raise

        staged_parts = (
            {rel for rel, _ in ParquetTable(self.spark, staging, self._ddl(), self.partition_by).partitions()}
            if self.partition_by
            else {""}
        )
        if self.partition_by:
            # partitions that keep their rows get the new files besides
            grown = (staged_parts - replaced) & {rel for rel, _ in existing}
            out = sorted(replaced)
            into = sorted(staged_parts - grown) + [f"{rel}/{name}" for rel in sorted(grown) for name in self._files(fs, f"{staging}/{rel}")]
        else:
            out, into = self._files(fs, self.path) if replaced else [], self._files(fs, staging)
        self._swap(fs, run, out, into)

    @staticmethod
    def _files(fs: _FileSystem, folder: str) -> list[str]:
        return [name for name, _ in fs.children(folder) if not name.startswith(("_", "."))]

    def _ddl(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema.fields)

    def _swap(self, fs: _FileSystem, run: str, out: list[str], into: list[str]) -> None:
        """Moves ``out`` to the run's trash and ``into`` from its staging folder into the table, or neither."""
        journal, staging, trash = (f"{self.path}/_{kind}-{run}" for kind in ("swap", "staging", "trash"))
        try:
            fs.write(journal, json.dumps({"out": out, "into": into}))
            for rel in out:
                fs.move(f"{self.path}/{rel}", f"{trash}/{rel}")
            for rel in into:
                fs.move(f"{staging}/{rel}", f"{self.path}/{rel}")
        except BaseException:
            self._undo(fs, run, out, into)
            fs.remove(journal)
            fs.remove(staging)
            raise
        fs.remove(journal)
        fs.remove(trash)
        fs.remove(staging)

    def _undo(self, fs: _FileSystem, run: str, out: list[str], into: list[str]) -> None:
        """Takes back those moves of a swap that were done; may itself be interrupted and repeated."""
        staging, trash = f"{self.path}/_staging-{run}", f"{self.path}/_trash-{run}"
        for rel in reversed(into):
            if not fs.exists(f"{staging}/{rel}"):
                fs.move(f"{self.path}/{rel}", f"{staging}/{rel}")
        for rel in reversed(out):
            if fs.exists(f"{trash}/{rel}"):
                fs.move(f"{trash}/{rel}", f"{self.path}/{rel}")

    def recover(self) -> None:
        """Undoes a swap that a killed driver left unfinished; its journal stays under another name."""
        fs = _FileSystem(self.spark, self.path)
        for name, _ in fs.children(self.path):
            if name.startswith("_swap-") and not name.endswith(".part"):
                run = name.removeprefix("_swap-")
                self._undo(fs, run, **json.loads(fs.text(f"{self.path}/{name}")))
                fs.move(f"{self.path}/{name}", f"{self.path}/_undone-{run}")

    # ------------------------------------------------------- load patterns
    def append(self, rows: DataFrame) -> None:
        """Appends ``rows`` bound by column name."""
        self.load(rows)

    def full_refresh(self, rows: DataFrame) -> None:
        """Afterwards the table holds exactly ``rows``."""
        self.load(rows, drop=lambda _values: True)
