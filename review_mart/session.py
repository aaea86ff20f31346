"""Session defaults and the shared work folder.

Jobs that must cut lineage or stage intermediate tables write them under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach.  A caller that runs without a cluster (tests, a laptop) sets that
option itself before calling in.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings the jobs are designed for.  Adaptive execution re-plans joins from
# runtime sizes (a broadcast only when the measured side is small), coalesces
# small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (exact distinct reviews, kept without a watermark so late
    # reviews still count) grows with the number of reviews: keep it in
    # RocksDB on local disk, checkpointed incrementally, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


# Ids are random hex digits: zstd stores them in half the space, the default codec hardly packs them.
PACKED = {"compression": "zstd"}


def build_session(
    master: str = "local[*]",
    app_name: str = "review_mart",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Raises when neither is set: intermediate tables must never land in a
    machine-local folder on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one intermediate table."""
    return f"{checkpoint_root(spark)}/review_mart/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str, scratch: list[str]) -> DataFrame:
    """The table written to a scratch folder and read back, so that Spark knows its size when it plans joins."""
    scratch.append(scratch_path(df.sparkSession, label))
    df.write.options(**PACKED).parquet(scratch[-1])
    return df.sparkSession.read.schema(df.schema).parquet(scratch[-1])


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table under ``path``, or an empty one if nothing has been written there yet.

    Any other error passes: an unreadable log must not look like an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def release_scratch(spark: SparkSession, paths: list[str]) -> None:
    """Empty intermediate tables this run wrote, once nothing reads them any more.

    Each folder is overwritten with an empty table, which drops its data files
    through the normal write path.  Only folders created by ``scratch_path``
    in the same run are ever passed here.
    """
    from concurrent.futures import ThreadPoolExecutor

    root = f"{checkpoint_root(spark)}/review_mart/"
    for path in paths:
        if not path.startswith(root):
            raise ValueError(f"refusing to release {path}: not a scratch folder of this library")
    empty = spark.createDataFrame([], "released boolean")
    if paths:
        with ThreadPoolExecutor(max_workers=min(8, len(paths))) as pool:
            list(pool.map(lambda p: empty.write.mode("overwrite").parquet(p), paths))
    paths.clear()
