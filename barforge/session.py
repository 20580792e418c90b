"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import ContextDecorator

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All times in the tables are UTC; truncation to minute, hour and day follows the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Scratch tables and checkpoints go there so that every executor sees them and a
    lost executor does not lose them. Only a local-mode session without the setting
    gets a private folder, which is then also used as its checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="barforge-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder under the shared folder."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


class Intermediates(ContextDecorator):
    """Deletes the tables that :func:`materialize` writes within it, once they are used up.

    For a block, or as a decorator for a job that returns plain values: a DataFrame that still reads
    such a table has to be kept. Only folders that this process wrote itself are deleted.
    """

    _open = threading.local()

    def __init__(self):
        self.made: list[DataFrame] = []

    def _recreate_cm(self):
        return type(self)()

    def __enter__(self) -> Intermediates:
        self._stack().append(self)
        return self

    def __exit__(self, *failure) -> None:
        self._stack().remove(self)
        self.delete(*self.made)

    @classmethod
    def _stack(cls) -> list[Intermediates]:
        if not hasattr(cls._open, "stack"):
            cls._open.stack = []
        return cls._open.stack

    @classmethod
    def add(cls, stored: DataFrame) -> None:
        if cls._stack():
            cls._stack()[-1].made.append(stored)

    def keep(self, stored: DataFrame) -> DataFrame:
        """Leaves a table to the block around this one, or for good."""
        self.made = [x for x in self.made if x is not stored]
        outer = [x for x in self._stack() if x is not self]
        if outer:
            outer[-1].made.append(stored)
        return stored

    def delete(self, *stored: DataFrame) -> None:
        """Deletes tables before the block ends."""
        for df in stored:
            path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(df.stored_in)
            path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
        self.made = [x for x in self.made if not any(x is df for df in stored)]


#: By default, Parquet checks the size of a page or row group only after 100 rows.
LARGE_ROWS = {"parquet.page.row.count.limit": 1, "parquet.block.row.count.limit": 4}


def materialize(df, large_rows: bool = False):
    """Write ``df`` once as Parquet to a new folder under the shared checkpoint folder
    and read it from there.

    Used where a plan would otherwise compute an expensive input twice (a self-join
    of an aggregate) and to cut lineage before a table is overwritten; a lost
    executor then re-reads the files instead of recomputing the inputs. Parquet keeps
    the data columnar and compressed, later reads prune its columns, and the planner
    sees its real size when choosing join strategies. The folder stays unless the call
    stands within :class:`Intermediates`.

    With ``large_rows``, pages and row groups hold few rows, so that the memory of a task that writes
    or reads rows of some megabytes doesn't grow with their number.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, "materialized")
    df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(folder)
    stored = spark.read.schema(df.schema).parquet(folder)
    stored.stored_in = folder
    Intermediates.add(stored)
    return stored
