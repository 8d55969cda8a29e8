"""Small tables that micro-batches add to, read at the same cost however many batches there were.

Each batch writes a folder of its own, so a batch that runs again replaces what it wrote. After every
``fold_every`` batches the next one first merges all rows so far into a snapshot; readers take the latest
snapshot and the few batches after it. Folders that a snapshot replaces are removed one snapshot later, as
somebody may still be reading them, and only by the process that wrote them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FOLD_EVERY = 10
BATCH, SNAPSHOT = "batch-", "upto-"


def _file_system(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def entry_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``; none when it does not exist. Other errors surface."""
    files, folder = _file_system(spark, path)
    return sorted(entry.getPath().getName() for entry in files.listStatus(folder)) if files.exists(folder) else []


class BatchLog:
    """Rows by micro-batch, with a bounded number of files to read.

    ``merge`` reduces rows that belong together (by default all are kept). It must give the same
    result however the rows were merged before.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                 fold_every: int = FOLD_EVERY):
        self.spark, self.path, self.schema, self.merge, self.fold_every = spark, path, schema, merge, fold_every
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def folders(self, before: int | None = None) -> list[str]:
        """The folders that hold everything from before a batch, or everything: at most a snapshot and ``fold_every`` batches."""
        def numbers(kind: str) -> list[int]:
            found = (int(name.removeprefix(kind)) for name in names if name.startswith(kind))
            return sorted(n for n in found if before is None or n < before)

        names = entry_names(self.spark, self.path)
        # A snapshot that a stopped run left unfinished does not count.
        upto = next((n for n in reversed(numbers(SNAPSHOT))
                     if "_SUCCESS" in entry_names(self.spark, os.path.join(self.path, f"{SNAPSHOT}{n}"))), None)
        return ([] if upto is None else [f"{SNAPSHOT}{upto}"]) + [f"{BATCH}{n}" for n in numbers(BATCH) if upto is None or n > upto]

    def before(self, batch: int | None = None) -> DataFrame | None:
        """The merged rows of all batches before ``batch`` (of all batches without one), or None if there is none."""
        folders = self.folders(batch)
        if not folders:
            return None
        return self.merge(self.spark.read.schema(self.schema).parquet(*(os.path.join(self.path, name) for name in folders)))

    def write(self, batch: int, rows: DataFrame) -> None:
        """Store the rows of a batch; batches come in ascending order, and the last may come again."""
        older = self.folders(batch)
        if len([name for name in older if name.startswith(BATCH)]) >= self.fold_every:
            self._store(self.before(batch), f"{SNAPSHOT}{older[-1].removeprefix(BATCH)}")
            self._remove(self._replaced)
            self._replaced = self._written & set(older)
        self._store(rows, f"{BATCH}{int(batch)}")

    def _store(self, rows: DataFrame, name: str) -> None:
        rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.path, name))
        self._written.add(name)

    def _remove(self, names: set[str]) -> None:
        for name in names:
            files, folder = _file_system(self.spark, os.path.join(self.path, name))
            files.delete(folder, True)
        self._written -= names


class VersionedTable:
    """A small table that is replaced as a whole again and again, such as totals or a panel of a dashboard.

    Readers take the newest finished version. A version is removed two later, by the process that wrote it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._written: list[int] = []

    def _folder(self, version: int) -> str:
        return os.path.join(self.path, f"version-{int(version)}")

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest version (of those before a given one), or None if there is none."""
        numbers = sorted(int(name.removeprefix("version-")) for name in entry_names(self.spark, self.path) if name.startswith("version-"))
        for version in reversed([n for n in numbers if before is None or n < before]):
            if "_SUCCESS" in entry_names(self.spark, self._folder(version)):
                return self.spark.read.parquet(self._folder(version))
        return None

    def write(self, version: int, rows: DataFrame) -> None:
        """Replace the table; the same version may be written again after a stop."""
        rows.write.mode("overwrite").parquet(self._folder(version))
        self._written = [n for n in self._written if n != version] + [version]
        while len(self._written) > 3:
            files, folder = _file_system(self.spark, self._folder(self._written.pop(0)))
            files.delete(folder, True)
