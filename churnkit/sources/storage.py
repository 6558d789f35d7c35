"""Where jobs store their tables, and how they write them.

Stored tables live under a *work folder*. Jobs take it as an argument; when a
caller passes none, the folder named by the session's ``spark.checkpoint.dir``
(the shared folder a cluster sets for reliable checkpoints) is used. Only a
local-mode session without that setting gets a fresh temporary folder, which
is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "churnkit"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions that lack one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
        if configured:
            configured = os.path.dirname(configured.rstrip("/"))
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a shared folder: jobs store tables and "
                "checkpoints there"
            )
        configured = tempfile.mkdtemp(prefix="churnkit-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def work_dir(spark: SparkSession, data_dir: str | None = None, job: str | None = None) -> str:
    """A folder for the stored tables of one job over one input folder.

    It lies under the checkpoint folder. Outputs of different inputs never
    share a folder (the name carries a short digest of the input path), and
    each run of a job gets a new subfolder, so a table that an earlier run
    returned stays readable. Pass jobs a folder of your own to replace output.
    """
    base = os.path.join(checkpoint_dir(spark), WORK_SUBDIR)
    if data_dir is not None:
        canonical = data_dir if "://" in data_dir else os.path.abspath(data_dir)
        digest = hashlib.sha1(canonical.rstrip("/").encode()).hexdigest()[:12]
        name = os.path.basename(canonical.rstrip("/")) or "data"
        base = os.path.join(base, f"{name}-{digest}")
    return os.path.join(base, job, uuid.uuid4().hex[:12]) if job else base


def write_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None
) -> None:
    """Write ``df`` as Parquet; ``overwrite`` replaces earlier output of a rerun."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headed tab-separated text, NULL as an empty field.

    Every part file starts with the header line, so each file reads back on
    its own. Sort ``df`` first to get part files in key order.
    """
    (
        df.write.mode(mode)
        .option("sep", "\t")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def partition_values(spark: SparkSession, pattern: str, column: str) -> list[str]:
    """Values of partition ``column`` in the folders matching the glob ``pattern``.

    A file-system listing only: no data file is opened.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(hadoop_path) or []
    values = []
    for status in statuses:
        for part in status.getPath().toString().split("/"):
            if part.startswith(f"{column}="):
                values.append(part[len(column) + 1:])
    return values
