"""Session helpers: table loading and the shared working folder.

Jobs that stage files, checkpoint streams or cut lineage need a folder that
every executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
private temporary folder, because there every task runs on this machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for staged files, checkpoints and sinks.

    Reads ``spark.checkpoint.dir`` (or a directory set with
    ``setCheckpointDir``). A local-mode session without one gets a fresh
    temporary folder, registered as its checkpoint directory; a cluster
    session without one is an error, since a machine-local folder would not
    be visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors; "
        "tessera stages files and stream checkpoints there"
    )


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark).rstrip('/')}/runs/{label}-{uuid.uuid4().hex[:12]}"


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself and no longer needs."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
