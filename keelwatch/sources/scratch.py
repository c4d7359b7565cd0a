"""Intermediate tables stored in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import functools
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from keelwatch.session import with_settings
from keelwatch.sources.files import ManagedFolder, exists, rename_if_absent

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keelwatch-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, parent: str | None = None) -> str:
    """Create a scratch directory under ``parent``, which defaults to the checkpoint directory.

    It is deleted when the enclosing :func:`scratch_scope` exits, or at application exit if there is none.
    """
    folder = ManagedFolder(
        spark, f"{parent or get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created inside the block on exit. Results must be consumed within the block.

    This prevents an application that runs many queries from filling the checkpoint directory.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def draft_of(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``path`` only if the block succeeds. ``path`` must not exist yet."""
    if exists(spark, path):
        raise FileExistsError(path)
    staging_path = (
        f"{create_scratch_folder(spark, posixpath.dirname(path) or '.')}/draft"
    )
    yield staging_path
    rename_if_absent(spark, staging_path, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it can be reused without recomputation.

    This truncates the lineage like ``checkpoint()``, but also allows column pruning on later
    reads and gives the planner accurate size statistics.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on the executors for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def stored_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to :func:`materialize` its result and then delete its intermediate scratch tables."""

    @functools.wraps(step)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession)
        with scratch_scope():
            return _store(step(rows, *args, **kwargs), folder)

    return wrapper


def _store(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows to Parquet and read them back, letting Spark clean up shuffle files that are no longer needed."""
    spark = rows.sparkSession
    with with_settings(spark, {_SHUFFLE_CLEANUP: True}):
        rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
