"""Spark session and shared-storage helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "incumbency", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster pass no master and let spark-submit decide; locally pass ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut long lineages and keep their stores there, so on a cluster it must be storage
    every executor sees; a cluster session that names none gets an error. In local mode a
    folder under the warehouse directory is set and used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = ensure_checkpoint_dir(spark, warehouse.rstrip("/") + "/_checkpoints")
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only where none is set (tests)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if "://" not in fallback:
            os.makedirs(fallback.removeprefix("file:"), exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        path = fallback
    return path


def materialize(df, name: str = "stored", kind: str = "parquet"):
    """Write ``df`` as a table ``name-<id>`` of format ``kind`` under the session's checkpoint folder
    and read it back. Unnamed copies of one session lie together in ``copies-<application id>``.

    Used where one table feeds many joins: the optimizer then plans against a short
    lineage, later reads prune columns and push filters into the stored copy, and a lost
    executor recomputes from the written files rather than from the raw scan.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark).rstrip("/")
    if name == "stored":
        folder += f"/copies-{spark.sparkContext.applicationId}"
    path = f"{folder}/{name}-{uuid.uuid4().hex}"
    df.write.format(kind).save(path)
    return spark.read.format(kind).schema(df.schema).load(path) if kind != "parquet" else spark.read.parquet(path)
