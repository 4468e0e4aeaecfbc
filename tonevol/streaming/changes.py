"""Keyed tables that take batches: each batch adds its changed rows, and readers take each key's newest.

A batch is one Parquet folder, which counts once Spark has committed it. Nothing is rewritten:
what a batch doesn't change stays in the files it is in, a batch applied again finds itself
there, and one that was stopped half-way is written anew beside its remains.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.outputs import committed_runs, latest_run, write_run

SEQUENCE = "_sequence"


def newest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values (an aggregate, combined map-side)."""
    others = [c for c in df.columns if c not in keys]
    pick = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns])


class ChangeLog:
    """The changes of one table under ``root``, by batch. There is one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def batches(self) -> list[str]:
        """Names of the applied batches."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        return sorted(n[len("batch="):] for n in names if n.startswith("batch=") and latest_run(self.spark, f"{self.root}/{n}"))

    def applied(self, batch: str) -> bool:
        return latest_run(self.spark, f"{self.root}/batch={batch}") is not None

    def changes(self, *batches: str) -> DataFrame | None:
        """The rows that the given batches (default: all) added, or None if there is no batch."""
        names = batches or self.batches()
        paths = [committed_runs(self.spark, f"{self.root}/batch={name}")[0] for name in names]
        return self.spark.read.parquet(*paths) if paths else None

    def append(self, batch: str, rows: Callable[[], DataFrame]) -> DataFrame:
        """Add the rows of a batch, unless it is there already; return the batch's rows."""
        if not self.applied(batch):
            write_run(rows().withColumn(SEQUENCE, F.lit(len(self.batches()))).write, f"{self.root}/batch={batch}")
        return self.changes(batch).drop(SEQUENCE)

    def read(self, keys: Sequence[str]) -> DataFrame | None:
        """The table as of now: the newest row of every key."""
        rows = self.changes()
        return None if rows is None else newest_rows(rows, keys, [SEQUENCE]).drop(SEQUENCE)


def changed_rows(fresh: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Rows of ``fresh`` that ``stored`` doesn't hold with the same values."""
    return fresh if stored is None else fresh.exceptAll(stored.select(*fresh.columns))
