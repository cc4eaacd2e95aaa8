"""A folder of Parquet tables with all-or-nothing appends and replacements.

Plain Parquet has no transactions, so every write goes to a staging folder
first and becomes visible with one directory rename (atomic on HDFS and local
file systems):

* ``append_once(name, df, batch_id)`` adds the folder ``<root>/<name>/<batch_id>``.
  A batch already committed is skipped, so rerunning a load after a stop
  never appends the same rows twice.
* ``replace(name, df)`` commits the next version ``<root>/<name>/_v<N>``;
  readers always take the newest committed version, so they see the old
  table or the new one, never a mix.
* ``fold(name, df)`` does the same for a table of many small appended batches.

A replaced version stays for readers that have begun with it, and goes with the
next replacement.  Only folders that the same store object has written are ever
removed, so those of an earlier run remain.

The store is meant for one writer per table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "_v"
STAGING = "_staging"


#: Folder inside a version that names the appended batches it includes.
COVERED = "_covered"


class FolderStore:
    def __init__(self, spark: SparkSession, root: str, bases: dict[str, str] | None = None):
        """``bases`` maps a table name to an existing Parquet path that holds its
        rows committed before this store; it is read, never written."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.bases = dict(bases or {})
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self._made: set[str] = set()
        self._retired: dict[str, list[str]] = {}

    # -- paths -----------------------------------------------------------------
    def _p(self, *parts: str):
        return self._Path("/".join([self.root, *parts]))

    def _children(self, name: str) -> list[str]:
        path = self._p(name)
        if not self._fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path)
                      if s.isDirectory())

    def segments(self, name: str) -> list[str]:
        return [c for c in self._children(name) if not c.startswith("_")]

    def versions(self, name: str) -> list[str]:
        return [c for c in self._children(name) if c.startswith(VERSION_PREFIX)]

    def exists(self, name: str) -> bool:
        return bool(name in self.bases or self.segments(name) or self.versions(name))

    # -- reading ---------------------------------------------------------------
    def read(self, name: str, schema: T.StructType | None = None,
             exclude: tuple[str, ...] = ()) -> DataFrame:
        """The committed rows of a table (empty with ``schema`` when absent).

        ``exclude`` leaves out the named appended batches.
        """
        versions = self.versions(name)
        if versions:
            version = f"{name}/{versions[-1]}"
            covered = {*self._children(f"{version}/{COVERED}"), *exclude}
            later = [f"{self.root}/{name}/{s}" for s in self.segments(name) if s not in covered]
            return self._read([f"{self.root}/{version}", *later], schema)
        paths = [self.bases[name]] if name in self.bases else []
        paths += [f"{self.root}/{name}/{s}" for s in self.segments(name) if s not in exclude]
        if paths:
            return self._read(paths, schema)
        if schema is None:
            raise FileNotFoundError(f"table {name} has no committed data under {self.root}")
        return self.spark.createDataFrame([], schema)

    def read_batch(self, name: str, batch_id: str) -> DataFrame:
        """The rows of one appended batch."""
        return self._read([f"{self.root}/{name}/{batch_id}"], None)

    def _read(self, paths: list[str], schema):
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    # -- writing ---------------------------------------------------------------
    def _stage(self, df: DataFrame, name: str) -> str:
        staged = f"{self.root}/{STAGING}/{name}-{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(staged)
        return staged

    def _commit(self, staged: str, target) -> bool:
        parent = target.getParent()
        if not self._fs.exists(parent):
            self._fs.mkdirs(parent)
        done = bool(self._fs.rename(self._Path(staged), target))
        if done:
            self._made.add(target.toString())
        return done

    def _retire(self, name: str, folders: list[str]) -> None:
        """Remove what the last call for ``name`` retired; ``folders`` follow with the next call."""
        for folder in self._retired.get(name, []):
            self._fs.delete(self._p(name, folder), True)
            self._made.discard(self._p(name, folder).toString())
        self._retired[name] = [f for f in folders if self._p(name, f).toString() in self._made]

    def has_batch(self, name: str, batch_id: str) -> bool:
        return self._fs.exists(self._p(name, batch_id))

    def append_once(self, name: str, df: DataFrame, batch_id: str) -> bool:
        """Append ``df`` as batch ``batch_id``; False when it was committed before."""
        if batch_id.startswith("_"):
            raise ValueError("batch ids must not start with '_'")
        if self.has_batch(name, batch_id):
            return False
        staged = self._stage(df, name)
        if self.has_batch(name, batch_id):  # another run committed meanwhile
            return False
        if not self._commit(staged, self._p(name, batch_id)):
            raise RuntimeError(f"could not commit batch {batch_id} of {name}")
        return True

    def append_tables(self, name: str, tables: dict[str, DataFrame], batch_id: str) -> None:
        """Commit several tables as one batch of ``name``: all become visible together."""
        staged = f"{self.root}/{STAGING}/{name}-{uuid.uuid4().hex}"
        for table, rows in tables.items():
            rows.write.parquet(f"{staged}/{table}")
        if not self._commit(staged, self._p(name, batch_id)):
            raise RuntimeError(f"could not commit batch {batch_id} of {name}")

    def replace(self, name: str, df: DataFrame, retired: list[str] | None = None) -> str:
        """Commit ``df`` as the newest version of ``name``; returns its path.

        The version names the batches appended so far, which it stands for;
        batches appended later are read beside it.
        """
        covered = self.segments(name)
        staged = self._stage(df, name)
        for batch in covered:
            self._fs.mkdirs(self._Path(f"{staged}/{COVERED}/{batch}"))
        versions = self.versions(name)
        number = int(versions[-1][len(VERSION_PREFIX):]) + 1 if versions else 1
        target = self._p(name, f"{VERSION_PREFIX}{number:09d}")
        if not self._commit(staged, target):
            raise RuntimeError(f"could not commit a new version of {name}")
        self._retire(name, [*versions[-1:], *(retired or [])])
        return target.toString()

    def fold(self, name: str, df: DataFrame) -> str:
        """:meth:`replace` the table by ``df``, its batches merged; they go too, but for the newest."""
        return self.replace(name, df, retired=self.segments(name)[:-1])
