"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from lexivote.sources import files

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ResourceScope(threading.local):
    """Resources owned by this thread's ``released`` block. Pickles as an empty scope for tasks."""

    held: ExitStack | None = None

    def __reduce__(self) -> tuple:
        return _ResourceScope, ()


class _SessionCloneCache(WeakKeyDictionary):
    """Maps each session to its config snapshot and clone. Pickles as an empty dict for tasks."""

    def __reduce__(self) -> tuple:
        return dict, ()


_scope = _ResourceScope()
_copies = _SessionCloneCache()


def _unique_name() -> str:
    return f"lexivote-{uuid.uuid4().hex}"


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is set, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    folder = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or current_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        folder = files.create_temporary_folder(
            spark, tempfile.gettempdir(), _unique_name()
        )
    if not current_dir:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that lasts until the application exits."""
    return files.create_temporary_folder(spark, shared_folder(spark), _unique_name())


@contextmanager
def released() -> Iterator[None]:
    """Release everything materialized, stored or broadcast in the ``with`` block when it exits.

    Long-running jobs need this, since by default Spark does not clean up checkpoints as they run.
    """
    with ExitStack() as stack:
        stack.callback(setattr, _scope, "held", _scope.held)
        _scope.held = stack
        yield


@dataclass(frozen=True)
class _PickledByValue:
    """Unpickles as ``value``. A plain broadcast would pickle this package's classes by reference."""

    value: object

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a Python value. The caller is responsible for bounding its size."""
    broadcast_var = spark.sparkContext.broadcast(_PickledByValue(value))
    if _scope.held:
        _scope.held.callback(broadcast_var.destroy)
    return broadcast_var


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate the lineage, for results that are read more than once."""
    if _scope.held:
        return store(rows)
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Rebind the plan to a cloned session with shuffle cleanup on, leaving other threads unaffected.

    Executors start separate Python workers for every session, so the clone is reused until the
    original session's config changes.
    """
    spark = rows.sparkSession
    conf, (cached_conf, cloned_session) = spark.conf.getAll, _copies.get(
        spark, (None, None)
    )
    if cached_conf != conf:
        cloned_session = rows._jdf.sparkSession().cloneSession()
        cloned_session.conf().set(_SHUFFLE_CLEANUP_CONF, "true")
        _copies[spark] = conf, cloned_session
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_cls.ofRows(cloned_session, rows._jdf.logicalPlan()), spark)


def _write_and_reread(rows: DataFrame, folder: str, reader: SparkSession) -> DataFrame:
    """Write to Parquet and read it back. The shuffle files are never reused, so Spark may drop them."""
    path = f"{folder}/rows"
    _with_shuffle_cleanup(rows).write.parquet(path)
    return reader.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, for large or wide results that benefit from column pruning."""
    if _scope.held:
        return _scope.held.enter_context(stored(rows))
    return _write_and_reread(
        rows, create_scratch_dir(rows.sparkSession), rows.sparkSession
    )


@contextmanager
def stored(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Store ``rows`` as Parquet for the duration of a ``with`` block, then delete the files.

    The rows are read back with the ``reader`` session if given, otherwise with their own session.
    """
    spark = rows.sparkSession
    with files.passing_folder(spark, shared_folder(spark), _unique_name()) as folder:
        yield _write_and_reread(rows, folder, reader or spark)


def keeping_only_result[**P](
    operator: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Decorate ``operator`` to ``store`` its result and release all its intermediate resources."""

    @functools.wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_stack = _scope.held
        with released():
            result = operator(*args, **kwargs)
            _scope.held = outer_stack
            return store(result)

    return wrapper
