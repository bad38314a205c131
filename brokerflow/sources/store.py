"""The table store: Parquet tables under one folder on shared storage.

Writes follow two rules.  A table is only replaced from data that has been
staged first (written to its own folder and read back), so a job never
reads and overwrites the same files in one plan, and a lost executor makes
Spark recompute from the staged copy instead of from the start of the job.
Partitioned tables are replaced partition by partition with dynamic
partition overwrite, so only the partitions a batch touches are rewritten.

The store root is a folder the caller names; jobs that need scratch space
take it from the session's ``spark.checkpoint.dir``, the shared folder the
cluster names for lineage cuts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return root


def new_store(spark: SparkSession, job: str) -> TableStore:
    """A fresh, uniquely named store under the session's shared folder."""
    return TableStore(spark, os.path.join(work_root(spark), "brokerflow", f"{job}-{uuid.uuid4().hex[:12]}"))


class TableStore:
    """Named Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._staged: set[str] = set()

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, name: str) -> bool:
        fs, p = self._fs_path(self.path(name))
        return fs.exists(p)

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        if schema is not None:
            df = df.select(*schema.fieldNames())
        return df

    def write(self, df: DataFrame, name: str, partition_by=(), mode: str = "overwrite") -> None:
        w = df.write.mode(mode)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a fresh staging folder and read it back.

        The folder is recorded; ``release_staged`` removes it once the
        caller no longer reads the returned frame.
        """
        where = self.path(os.path.join("_staging", f"{name}-{uuid.uuid4().hex[:12]}"))
        self._staged.add(where)
        df.write.parquet(where)
        return self.spark.read.schema(df.schema).parquet(where)

    def staging_mark(self) -> frozenset[str]:
        """The staging folders made so far; pass it to ``release_staged``."""
        return frozenset(self._staged)

    def release_staged(self, since: frozenset[str] = frozenset()) -> None:
        """Remove the staging folders this store made after ``since``.

        Only folders created by this store in this run are ever removed.
        """
        for where in sorted(self._staged - since):
            fs, p = self._fs_path(where)
            fs.delete(p, True)
            self._staged.discard(where)

    def replace_partitions(self, df: DataFrame, name: str, partition_by) -> None:
        """Overwrite only the partitions present in ``df``.

        When the table exists, ``df`` may read from it, so it is staged first;
        a new table is written directly.
        """
        if not self.exists(name):
            self.write(df, name, partition_by)
            return
        mark = self.staging_mark()
        self.overwrite_partitions(self.stage(df, name), name, partition_by)
        self.release_staged(mark)

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by) -> None:
        """Like ``replace_partitions`` without a staged copy; ``df`` must not read from the table."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet(self.path(name))

    def replace_table(self, df: DataFrame, name: str, partition_by=()) -> None:
        """Overwrite the whole table (from a staged copy when it exists)."""
        if not self.exists(name):
            self.write(df, name, partition_by)
            return
        mark = self.staging_mark()
        self.write(self.stage(df, name), name, partition_by)
        self.release_staged(mark)
