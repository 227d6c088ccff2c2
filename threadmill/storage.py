"""Shared storage paths and scratch space for intermediate results."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from threadmill.session import is_local_mode


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop-compatible file system. For path operations and marker files only; use Spark for data."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(
                (Location(self.spark, escape_glob(self.uri)) / pattern)._path
            )
            or []
        )

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.uri.rpartition("/")[0])

    def absolute(self) -> "Location":
        """Return the fully qualified path, which resolves identically in any process."""
        return Location(self.spark, self._fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._fs.getContentSummary(self._path).getLength()

    def glob(self, pattern: str, files_only: bool = False) -> list["Location"]:
        """List the paths under this directory that match ``pattern``, sorted by name."""
        matches = (
            match
            for match in self._matches(pattern)
            if not files_only or match.isFile()
        )
        return [Location(self.spark, match.getPath().toString()) for match in matches]

    def last(self, pattern: str) -> "Location | None":
        """Return the last match of ``pattern`` in name order, or None if nothing matches."""
        matches = self._matches(pattern)
        return (
            Location(self.spark, matches[-1].getPath().toString()) if matches else None
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    @contextmanager
    def new_subfolder(self, prefix: str) -> Iterator["Location"]:
        """Yield a unique temporary path under this directory and delete it recursively on exit."""
        temp_dir = self / f"{prefix}{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            temp_dir._fs.delete(temp_dir._path, True)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.uri)
        target.parent.make_folder()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file. Fails if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session without separate executors may leave it unset. It then gets a temporary one until Python exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="threadmill-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/threadmill-{uuid.uuid4().hex}"


def temporary_scratch_dir(spark: SparkSession) -> AbstractContextManager[Location]:
    """Return a context manager that yields a scratch directory on shared storage and deletes it on exit."""
    return Location(spark, get_shared_dir(spark)).new_subfolder("threadmill-")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so they survive executor loss. Partitioning is preserved."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, area: Location | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet. Unlike ``checkpoint``, this allows column pruning and accurate size statistics.

    If a scratch directory ``area`` is given, the files are written under it and are deleted with it.
    """
    path = (
        (area / uuid.uuid4().hex).uri if area else new_scratch_path(rows.sparkSession)
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Partitions cached on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
