"""Session-level helpers: the shared work folder used to cut lineage and keep job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (also registered for ``checkpoint()``).

    On a cluster this setting must name storage every executor can reach. Only a local
    session without the setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tablelens-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared work folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    checkpoint_root(spark)
    return os.path.join(root, "tablelens-jobs", job, uuid.uuid4().hex)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet to a new folder under the shared work folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the input only once and
    stores it columnar, so later passes read just the columns they use.
    """
    spark = df.sparkSession
    path = job_folder(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


class WorkFiles:
    """Parquet results between the steps of one job, each deleted once it is replaced or dropped.

    Spark also deletes the shuffle files of each step when its result is written, so that a job of
    many steps needs no more disk than its largest step.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.folders = spark, job_folder(spark, job), {}

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write df, after any rows that were added to this name before, and read all of them."""
        folder = self.folders.setdefault(name, os.path.join(self.root, f"{name}-{uuid.uuid4().hex}"))
        setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = self.spark.conf.get(setting, "false")
        self.spark.conf.set(setting, "true")
        try:
            df.write.mode("append").option("compression", "zstd").parquet(folder)
        finally:
            self.spark.conf.set(setting, before)
        return self.spark.read.schema(df.schema).parquet(folder)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write df, which may read the earlier rows of this name, and delete those."""
        old = self.folders.pop(name, None)
        new = self.add(name, df)
        self._delete(old)
        return new

    def drop(self, *names: str) -> None:
        for name in names:
            self._delete(self.folders.pop(name, None))

    def _delete(self, folder: str | None) -> None:
        if folder:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
