"""SparkSession configuration and helpers for managing intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Parquet writes the statistics needed for data skipping only for this timestamp type.
_TIMESTAMP_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Tuning only: none of these settings affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **_TIMESTAMP_SETTINGS,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches run the same plans repeatedly; these settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Keep streaming state on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Rows expand to about ten times their on-disk size when sorted for a write or a shuffle.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_CLUSTER_PARTITIONS = 200


def build_session(
    app_name: str = "roadpace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the recommended settings; ``spark-submit`` picks the master if unset."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY, _default_shuffle_partitions(spark)),
    )
    return spark


def streaming_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply defaults to unset streaming settings for queries started within the context."""
    defaults = {
        **_STATE_SETTINGS,
        **_TIMESTAMP_SETTINGS,
        _SHUFFLE_PARTITIONS_KEY: _default_shuffle_partitions(spark),
    }
    return _use_conf_defaults(spark, defaults)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small input splits to limit sort memory per task, unless a split size is already set."""
    return _use_conf_defaults(spark, _SMALL_SPLIT_SETTINGS)


@contextmanager
def _use_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def new_work_folder(spark: SparkSession, name: str) -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder. On a cluster that would not be
    shared, so the missing setting is an error there.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadpace-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Truncate lineage by writing ``rows`` to shared storage as Parquet and reading them back.

    The table survives executor loss. Unlike a checkpoint, it has an accurate on-disk size, so
    later joins are planned from that size rather than from estimates that compound across
    iterations.
    """
    path = new_work_folder(rows.sparkSession, name)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources of ``rows`` from plan statistics, without a scan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition input with too few partitions for the cores, before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() < parallelism
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, wait for all and raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _default_shuffle_partitions(spark: SparkSession) -> str:
    """Use one partition per core, with a minimum on clusters as executors may not be up yet."""
    parallelism = spark.sparkContext.defaultParallelism
    return str(
        parallelism if _is_local(spark) else max(parallelism, _MIN_CLUSTER_PARTITIONS)
    )
