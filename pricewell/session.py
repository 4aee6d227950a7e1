"""Session settings and the shared work folder used for checkpoints and tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all time arithmetic, AQE so that
# join strategy, partition counts and skewed partitions are re-planned with
# runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "pricewell",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, materialised intermediate tables and job outputs
    that have no explicit destination go below it.  It must be a folder that
    every executor sees (HDFS, object store, shared mount).  Without the
    setting, a folder below the SQL warehouse is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        # The warehouse folder is the session's other shared location.
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_pricewell_work"
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut a DataFrame's lineage by writing it as a parquet table in the
    shared work folder and reading it back.

    Used where a plan would otherwise recompute the same large subtree for
    several branches.  The rows are computed once; the table lives in the
    folder named by ``spark.checkpoint.dir`` (visible to every executor, so
    losing an executor loses nothing), and the read-back plan carries real
    file sizes for AQE's join choices.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "tables/materialized")
    df.write.mode("error").parquet(path)
    table = spark.read.parquet(path)
    table.stored_at = path
    return table


def release(table) -> None:
    """Delete the files of a table that ``materialize`` returned; nothing may read it any more."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(table.stored_at)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whichever file system it names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)
