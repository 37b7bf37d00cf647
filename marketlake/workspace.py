"""Where jobs put the folders they write.

Output and lineage-cutting tables go under the shared folder that the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a fresh private folder, which is what tests and single-machine runs use.
Every job writes into a new subfolder of its own and never over its inputs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="marketlake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, not yet existing folder for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def written(table: DataFrame) -> DataFrame:
    """The table written once to a fresh folder and read from there, for results that a job needs several times."""
    path = new_folder(table.sparkSession, "interim")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def is_there(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage the path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
