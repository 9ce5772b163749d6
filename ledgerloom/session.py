"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that publish files or cut lineage need a folder every executor can reach. The cluster
names it in ``spark.checkpoint.dir``; when that is unset, the session's warehouse folder
(``spark.sql.warehouse.dir``, where Spark keeps managed tables) is used instead. On a cluster that
folder must not be a local one, which only one machine sees; in a ``local[n]`` session it may.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/") if path else None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for work files."""
    path = _checkpoint_dir(spark)
    if path:
        return path
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    on_cluster = not spark.sparkContext.master.startswith("local")
    if warehouse and on_cluster and (warehouse.startswith("file:") or ":" not in warehouse):
        raise RuntimeError(f"{warehouse} is a local folder; set spark.checkpoint.dir to one that every executor can reach")
    if warehouse:
        return f"{warehouse.rstrip('/')}/_ledgerloom"
    raise RuntimeError(
        "neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set; "
        "point one at a folder every executor can reach"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/ledgerloom/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in shared storage so later stages and retries start from stored
    files instead of recomputing a long plan: a reliable checkpoint when a checkpoint folder
    is configured, else a Parquet copy in the shared work folder."""
    spark = df.sparkSession
    if _checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    path = work_dir(spark, "stored")
    df.write.parquet(path)
    return spark.read.parquet(path)


def scale_settings(
    input_bytes: int,
    target_partition_bytes: int = 256 * 1024 * 1024,
    min_partitions: int = 8,
) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``.

    Shuffles start with about one partition per ``target_partition_bytes`` of input (adaptive
    execution coalesces small ones and splits skewed ones at run time), scans split files at
    the same size, and skewed join partitions are split once they exceed a few targets. Apply
    with ``for k, v in scale_settings(n).items(): spark.conf.set(k, v)``.
    """
    partitions = max(min_partitions, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }
