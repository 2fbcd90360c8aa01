"""SparkSession defaults and the library's tuning settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

LOCAL_DEFAULTS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.ratebook.tableBuckets": "1",
}


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting. It affects how work is partitioned, never the result."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Documents larger than this are split into chunks of about this size.
CHUNK_BYTES = IntSetting("spark.ratebook.pieceBytes", 2 << 20)
# A stored file larger than this is read by a dedicated task.
LARGE_FILE_BYTES = IntSetting("spark.ratebook.largeFileBytes", 128 << 20)
# Each month of a load is stored in this many partitions, hashed by file key.
TABLE_BUCKETS = IntSetting("spark.ratebook.tableBuckets", 8)
# Input with a stored size above this is loaded in several batches, each committed separately.
LOAD_BYTES = IntSetting("spark.ratebook.loadBytes", 1 << 40)
# A join side is broadcast only if its measured size is at most this.
BROADCAST_BYTES = IntSetting("spark.ratebook.broadcastBytes", 64 << 20)
# In a many-to-many join, a join key with more matches than this is split across several tasks.
PARTNERS_PER_TASK = IntSetting("spark.ratebook.partnersPerTask", 250)
# Maximum number of rows a single task handles for one group, one exploded row or one graph.
ROWS_PER_TASK = IntSetting("spark.ratebook.rowsPerTask", 500_000)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("ratebook").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session, tuned to parallelize even small tables across cores."""
    return build_session(f"local[{cores}]", {**LOCAL_DEFAULTS, **(settings or {})})


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve a path as Spark does: without a scheme, it is on the default file system, which may not be local."""
    if ":/" in path or _get_default_file_system(spark).startswith("file:"):
        return path
    if not path.startswith("/"):
        raise ValueError(f"{path!r} must be an absolute path or a URI.")
    return _get_default_file_system(spark).rstrip("/") + path


@lru_cache(maxsize=8)
def _get_default_file_system(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first()["value"]
