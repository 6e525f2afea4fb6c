"""Session settings and the shared working folder.

Jobs that cut lineage, land tables or keep streaming checkpoints write below the
folder named by ``spark.checkpoint.dir``: on a cluster that is a shared file
system every executor can reach. The library only reads that setting; callers
(tests, command-line runs) set it when it is missing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE turns small join sides into broadcasts
# only after measuring them at run time, splits skewed shuffle partitions and
# coalesces tiny ones, so no join needs an unchecked broadcast hint.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


#: A function of the session that names its shared folder where the session does not; none by default.
choose_work_dir: Callable[[SparkSession], str] | None = None


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs rely on (all are session-scoped)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "creatorlens") -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` is applied only when the session does not name one yet.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_recommended_conf(spark)
    if checkpoint_dir and not configured_checkpoint_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by the session, or None when none is set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    return value or None


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    The session must name ``spark.checkpoint.dir``, a folder that all executors share, unless the application
    has set ``choose_work_dir``.
    """
    value = configured_checkpoint_dir(spark) or (choose_work_dir and choose_work_dir(spark))
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that its path names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared working folder, or below that of the ``scratch_folder`` block around."""
    return f"{_scratch.get() or work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Keep all stage tables written in this block in one new folder, which is deleted at its end.

    It goes after an error as well, and when the application is told to stop. DataFrames that read from it cannot
    be used after the block.
    """
    path = fresh_dir(spark, name)
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(at)
    files.deleteOnExit(at)
    outer = _scratch.set(path)
    try:
        yield path
    finally:
        _scratch.reset(outer)
        files.delete(at, True)


def cut_lineage(df, name: str = "stage"):
    """Materialise a DataFrame as a Parquet table in the shared folder and read it back.

    One job writes it (a reliable RDD checkpoint would compute the plan twice
    unless cached), and the files survive the loss of any executor.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
