"""Session settings and the shared work folder.

Jobs that write snapshots, reject files or checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``.  When that setting is absent, a session that runs
on one machine takes a fresh local folder, and also registers it as the checkpoint folder so
that ``DataFrame.checkpoint()`` works; on a cluster, whose machines do not share such a
folder, it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, adaptive execution with skew handling,
# a UTC session clock so dates and timestamps mean the same everywhere, and streaming state
# that spills to disk.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def scale_settings(input_bytes: int, partition_bytes: int = 256 * 1024 ** 2) -> dict[str, str]:
    """Partition sizing for a run over ``input_bytes`` of Parquet input.

    Scans are split into ``partition_bytes`` pieces.  The jobs project and pre-aggregate
    before they shuffle, so a shuffle carries roughly a quarter of the input; the initial
    shuffle partition count targets ``partition_bytes`` per partition of that volume and is
    capped at 32,768 so that map tasks x reduce partitions stays manageable.  Adaptive
    execution then merges small partitions and splits skewed ones.
    """
    shuffle = min(32768, max(200, int(input_bytes // 4 // partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def _storage(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and the path as it takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def size_for_input(spark: SparkSession, data_dir: str) -> None:
    """Apply ``scale_settings`` for the files under ``data_dir``."""
    storage, place = _storage(spark, data_dir)
    for key, value in scale_settings(storage.getContentSummary(place).getLength()).items():
        spark.conf.set(key, value)


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tradeflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and the UI off.

    Without ``master`` the one given to ``spark-submit`` holds, and without
    ``shuffle_partitions`` the number that the session is configured with.
    """
    builder = SparkSession.builder.master(master) if master else SparkSession.builder
    builder = (builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    settings = {**RECOMMENDED_CONF, **(extra or {})}
    if "spark.checkpoint.dir" in settings and "spark.sql.warehouse.dir" not in settings:
        # Keep the SQL catalog's folder next to the run's other scratch output.
        settings["spark.sql.warehouse.dir"] = settings["spark.checkpoint.dir"].rstrip("/") + "/warehouse"
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def is_one_machine(master: str) -> bool:
    """Whether a session with this master runs in a single process."""
    return master == "local" or master.startswith("local[")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only if none is set.

    Raises ``RuntimeError`` on a cluster where none is set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not is_one_machine(spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def work_root(spark: SparkSession) -> str:
    """Root of the shared work folder for written snapshots and side outputs."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        ensure_checkpoint_dir(spark)
        configured = spark.conf.get("spark.checkpoint.dir")
    return configured.rstrip("/")


def new_output_path(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/tradeflow/{job}/{uuid.uuid4().hex}"


def make_private_dir(spark: SparkSession, path: str) -> None:
    """Create a new folder that only its owner can read, on any storage that Hadoop reaches.

    The folder must not exist yet, so an existing folder's permissions are never changed.
    Object stores without permissions keep their own access rules.
    """
    storage, place = _storage(spark, path)
    if storage.exists(place):
        raise FileExistsError(path)
    owner_only = spark._jvm.org.apache.hadoop.fs.permission.FsPermission("700")
    storage.mkdirs(place, owner_only)
    storage.setPermission(place, owner_only)  # mkdirs applies the process's mask
