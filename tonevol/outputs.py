"""Replacing outputs without deleting anything.

A rerun must replace an earlier run's output, but jobs never delete a path
they were given. Each write therefore goes to a fresh run folder under the
output path, ``<path>/run=<sortable id>``, and counts once Spark's job commit
has written its ``_SUCCESS`` marker. Readers take the newest committed run,
so a rerun replaces the output and a write stopped half-way is never seen.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), jvm.org.apache.hadoop.fs.Path


def new_run_path(path: str) -> str:
    """A fresh run folder under ``path``; names sort by creation time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def committed_runs(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> list[str]:
    """Committed run folders under ``path``, oldest first."""
    fs, Path = _fs(spark, path)
    base = Path(path)
    if not fs.exists(base):
        return []
    runs = sorted(st.getPath().toString() for st in fs.listStatus(base) if st.getPath().getName().startswith("run="))
    return [r for r in runs if fs.exists(Path(f"{r}/{marker}"))]


def latest_run(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> str | None:
    runs = committed_runs(spark, path, marker)
    return runs[-1] if runs else None


def write_run(writer: DataFrameWriter, path: str, fmt: str = "parquet", **options) -> str:
    """Write through ``writer`` into a fresh run folder of ``path``; return the folder."""
    run = new_run_path(path)
    writer.options(**options).format(fmt).save(run)
    return run


def read_latest(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None,
                **options) -> DataFrame:
    """Read the newest committed run of ``path``."""
    run = latest_run(spark, path)
    if run is None:
        raise FileNotFoundError(f"no committed run under {path}")
    reader = spark.read.options(**options)
    if schema:
        reader = reader.schema(schema)
    return reader.format(fmt).load(run)
