"""Utilities for small files and scratch directories on Spark's configured file system."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory of small text files, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        """List the file and directory names that match a glob pattern, in ascending order."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern))
        ]

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a directory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a text file atomically; raise `FileExistsError` if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def new_temporary_folder(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self._child(f"cofferlake-{uuid4().hex}")
        self._files.mkdirs(folder)
        self._files.deleteOnExit(folder)
        return folder.toString()

    def _child(self, name: str):
        return self._path_class(self._path, name)


def scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder that every executor can reach, inside the one named by `spark.checkpoint.dir`.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cofferlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).new_temporary_folder()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing them to shared scratch storage and reading them back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics.
    """
    return _ScratchDataset(rows).rows


class IterativeMaterializer:
    """A variant of `materialize` for loops, where each iteration deletes the previous one's scratch directory."""

    def __init__(self):
        self._latest: _ScratchDataset | None = None

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`. The DataFrame returned by the previous call can no longer be read."""
        previous, self._latest = self._latest, _ScratchDataset(rows)
        if previous:
            previous.remove()
        return self._latest.rows


class _ScratchDataset(Folder):
    """A DataFrame materialized as Parquet in its own scratch directory."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        path = scratch_folder(spark)
        super().__init__(spark, path)
        rows.write.parquet(f"{path}/rows")
        self.rows = spark.read.schema(rows.schema).parquet(f"{path}/rows")

    def remove(self) -> None:
        self._files.delete(self._path, True)
