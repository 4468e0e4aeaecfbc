"""Session helpers: a configured SparkSession and lineage cuts.

Jobs never create folders of their own on a cluster. Lineage is cut with
``DataFrame.checkpoint`` into the shared folder the cluster names in
``spark.checkpoint.dir``; when no such folder is configured the frame is
persisted instead, so results never depend on a machine-local path.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "tonevol",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured."""
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession) -> str:
    """The shared checkpoint folder, for jobs that must write files; an error if none is configured."""
    directory = checkpoint_dir(spark)
    if not directory:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return directory.rstrip("/")


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Cut the lineage of a frame that several later passes read.

    With a shared checkpoint folder the frame is written there once as a
    Parquet table and read back, so later reads get column pruning and
    filter pushdown and survive the loss of any executor. Without one it is
    persisted to memory and disk (recomputed from lineage if lost).
    """
    spark = df.sparkSession
    directory = checkpoint_dir(spark)
    if directory:
        path = f"{directory.rstrip('/')}/tonevol-tables/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _state(spark: SparkSession, data_dir: str) -> str:
    """The folder and the sizes and times of the files in its tables, which change when rows land."""
    path = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for table in files.listStatus(path) if files.exists(path) else []:
        for file in files.listStatus(table.getPath()) if table.isDirectory() else [table]:
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return f"{os.path.abspath(data_dir)} {hash(tuple(sorted(found)))}"


_STORE: dict[tuple[str, str, str], DataFrame] = {}


def memo(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Build a derived table of a data folder once per session and reuse it until new data lands there.

    The table is materialised (see ``materialize``).
    """
    key = (spark.sparkContext.applicationId, _state(spark, data_dir), name)
    if key not in _STORE:
        _STORE[key] = materialize(build(), name)
    return _STORE[key]


def built(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """A derived table of a data folder, if ``memo`` has built it in this session."""
    return _STORE.get((spark.sparkContext.applicationId, _state(spark, data_dir), name))


_VALUES: dict[tuple[str, str, str], object] = {}


def remember(spark: SparkSession, data_dir: str, name: str, build: Callable[[], object]):
    """Build something other than a table (a chosen source, fitted models) once per session and state of a data folder."""
    key = (spark.sparkContext.applicationId, _state(spark, data_dir), name)
    if key not in _VALUES:
        _VALUES[key] = build()
    return _VALUES[key]


def forget(spark: SparkSession | None = None) -> None:
    """Drop the session's derived tables, choices and models (all sessions when spark is None)."""
    app = spark.sparkContext.applicationId if spark is not None else None
    for key in [k for k in _VALUES if app is None or k[0] == app]:
        del _VALUES[key]
    for key in [k for k in _STORE if app is None or k[0] == app]:
        if _STORE[key].is_cached:
            _STORE[key].unpersist()
        del _STORE[key]
