"""Where jobs store their intermediate and final tables.

Stored steps go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session.  Only when it is unset
(local runs and tests) is one set, below the session's warehouse folder.
Every run takes a fresh sub-folder, so reruns never touch earlier output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session. A local session without one gets a folder below its warehouse; on a cluster it must be set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{checkpoint_root(spark).rstrip('/')}/rowsmith/{job}/{uuid.uuid4().hex}"


def table_path(sf_dir: str, name: str) -> str:
    """Where table ``name`` lives in a folder of tables."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str):
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(sf_dir, name))
