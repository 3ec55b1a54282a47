"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings every job needs: timestamps are zoneless wall clocks, so the session zone is pinned
# to UTC; adaptive execution re-plans joins from runtime sizes and splits skewed partitions (one
# source account carries a tenth of all transactions). Cleaning a row takes much generated code, and the JVM
# only interprets methods above 8,000 bytes: Spark then has to generate smaller ones. Feed text takes some 16 times
# its Parquet size and more in memory where repeats are collapsed, so a task reads far less of it than the usual 128 MB.
JOB_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.files.maxPartitionBytes": "8m",
}
# Shuffles start with at least so many partitions; adaptive execution joins those of small tables. With few, each task
# that collapses repeats or takes the last row of a key has to hold a fixed share of all rows. Beyond 200 partitions
# Spark also keeps the rows in memory that a task sends.
PARTITIONS = 200


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in JOB_SQL_CONF.items():
        spark.conf.set(key, value)
    partitions = max(PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", partitions)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (for example to an object-store path) because executors may be
    lost and lineage is cut by writing there. Only a local-mode session without the setting gets a
    private folder of its own, which is then registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    local = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the shared folder."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the completely written folders below ``path``; none if it does not exist.

    Any other failure to read it is raised, so that lost state is never taken for a first run.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    done = lambda folder: fs.exists(spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))
    return sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory() and done(s.getPath()))
