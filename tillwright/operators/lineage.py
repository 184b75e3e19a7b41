"""Checkpoint intermediate results to shared storage, so that they survive executor loss."""

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder for as long as it runs.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillwright-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and save it as a reliable checkpoint.

    Jobs checkpoint an aggregate that they reuse (for totals, medians, ranks), so that the much larger
    source tables are scanned only once.
    """
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
