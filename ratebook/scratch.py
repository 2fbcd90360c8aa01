"""Intermediate results, stored in a shared scratch directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from ratebook.session import qualify_path
from ratebook.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if scratch_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        scratch_dir = _get_local_temp_dir()
    if checkpoint_dir is None:
        context.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return qualify_path(
        spark, f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch directory."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


class StagedDataFrame:
    """A DataFrame written once to a new Parquet directory, so that later reads benefit from column pruning.

    The directory is deleted when the application exits, or earlier by :meth:`discard`.
    """

    def __init__(self, rows: DataFrame):
        self._folder = new_scratch_path(rows.sparkSession, "staged")
        atexit.register(self.discard)
        rows.write.parquet(self._folder)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(
            storage.literal(self._folder)
        )

    def discard(self) -> None:
        atexit.unregister(self.discard)
        filesystem, path = storage.resolve_uri(self._folder)
        with suppress(FileNotFoundError):
            filesystem.delete_dir(path)


def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="ratebook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
