"""Folders on any Hadoop file system, and working space that every executor can reach."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_working_space: ContextVar["Folder | None"] = ContextVar("working_space", default=None)

_published_paths: set[str] = set()
"""The folders that this run has written and put into tables. It removes no others from there."""


class Folder:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = (
            parent._new_path if parent else spark._jvm.org.apache.hadoop.fs.Path
        )
        self._path = self._new_path(self.path)
        if parent:
            self._fs = parent._fs
        else:
            self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", self)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> "Folder":
        self._fs.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """The entries of the folder; none if it is missing."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def size(self) -> int:
        """Bytes in all files below the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def numbers(self, prefix: str) -> list[int]:
        """The numbers of the entries named by the prefix and a number, rising."""
        return sorted(
            int(n.removeprefix(prefix)) for n in self.names() if n.startswith(prefix)
        )

    def move_to(self, target: "Folder") -> None:
        """Rename the folder. The target must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def retire(self, name: str) -> None:
        """Take a superseded subfolder out of the table that this folder holds.

        It is removed if this run wrote it. What another run wrote is kept, below ``_superseded``,
        where no reader of the table looks; whether it goes is for the table's owner to say.
        """
        old = self / name
        if old.path in _published_paths:
            _published_paths.discard(old.path)
            self._fs.delete(old._path, True)
        else:
            old.move_to(self / f"_superseded/{name}")

    @contextmanager
    def scratch(self, label: str = "scratch") -> Iterator["OwnFolder"]:
        """Create a subfolder and remove it afterwards."""
        child = OwnFolder(self, label)
        try:
            yield child
        finally:
            child.remove()


class OwnFolder(Folder):
    """A new subfolder whose name no other run uses."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(
            parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}", parent
        )
        self.create()

    def publish(self, name: str, target: Folder) -> None:
        """Make a finished subfolder appear in a table, all at once."""
        (self / name).move_to(target)
        _published_paths.add(target.path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The current :func:`working_space`, or else the one named in ``spark.checkpoint.dir``.

    Only a local session, whose tasks all see one disk, may go without that setting.
    """
    if current := _working_space.get():
        return current
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="clicksieve-"))
        path = context.getCheckpointDir()
    return Folder(spark, path) / "clicksieve"


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Give the block a shared folder of its own, which goes away with all that is stored in it."""
    with get_shared_folder(spark).scratch("run") as folder:
        token = _working_space.set(folder)
        try:
            yield
        finally:
            _working_space.reset(token)


def storing_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Run an operator, whose first argument is a DataFrame, in a :func:`working_space`."""

    @wraps(operator)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        outside = get_shared_folder(rows.sparkSession)
        with working_space(rows.sparkSession):
            return materialize(
                operator(rows, *arguments, **options), operator.__name__, outside
            )

    return run


def get_input_bytes(rows: DataFrame) -> int:
    """The size of the files that the rows are computed from. None of them is opened."""
    spark = rows.sparkSession
    settings = spark._jsc.hadoopConfiguration()
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    new_uri = spark._jvm.java.net.URI
    paths = (new_path(new_uri(file)) for file in rows.inputFiles())
    return sum(
        path.getFileSystem(settings).getFileStatus(path).getLen() for path in paths
    )


def count_input_rows(rows: DataFrame) -> int:
    """The rows in the Parquet files that the rows are computed from. Only footers are read."""
    paths = (unquote(file) for file in rows.inputFiles() if file.endswith(".parquet"))
    # The reader takes every path as a pattern.
    patterns = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return (
        rows.sparkSession.read.schema(StructType()).parquet(*patterns).count()
        if patterns
        else 0
    )


def new_output_path(spark: SparkSession, label: str) -> str:
    """A fresh path in the shared folder, for the tables of one run."""
    return OwnFolder(get_shared_folder(spark), label).path


def materialize(rows: DataFrame, label: str, folder: Folder | None = None) -> DataFrame:
    """Compute rows once, into a table in ``folder`` (by default the shared one).

    This cuts the lineage in a way that survives lost executors, and it tells the planner the
    true size of the rows, so that only what is really small gets broadcast.
    """
    folder = folder or get_shared_folder(rows.sparkSession)
    path = f"{folder.path}/{label}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
