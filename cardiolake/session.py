"""Session settings and the shared work folder used for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job relies on: UTC session time, AQE with skew-join splitting, and
# dynamic partition overwrite so that a re-run of one micro-batch replaces only its
# own partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Keyed streaming state, where a query keeps any, lives in RocksDB on
    # local disk, with checkpoints in the shared folder, instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint files of materialized intermediates are removed once no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "cardiolake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    The web UI stays off unless ``spark.ui.enabled`` is passed as ``"true"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only a local
    session without the setting gets a private folder of its own, which later jobs of
    the same application reuse.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} must name shared storage on a cluster")
        # The setting cannot be changed on a running session, so the private folder of
        # a local session is remembered per application instead.
        app = spark.sparkContext.applicationId
        root = _LOCAL_ROOTS.get(app)
        if root is None:
            root = _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="cardiolake-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs that run Python on executors (such as HTTP delivery) need
    the package there. When it was not installed on the cluster or passed with
    ``--py-files``, a zip of it is written once per session to the shared work folder
    and added with ``addPyFile``.
    """
    key = "spark.cardiolake.shipped"
    if spark.conf.get(key, "false") == "true":
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(work_root(spark), f"cardiolake-{uuid.uuid4().hex[:8]}.zip")
    if target.startswith(("file:", "/")):
        local = target.removeprefix("file:")
    else:  # only this process reads the archive, and Spark sends it to the executors
        local = os.path.join(tempfile.mkdtemp(prefix="cardiolake-"), os.path.basename(target))
    os.makedirs(os.path.dirname(local), exist_ok=True)
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("cardiolake", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(local)
    spark.conf.set(key, "true")


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the work folder.

    Used for small intermediate tables that a plan reads several times (decoded beats,
    silence episodes), so their inputs are not parsed and ordered again for each use.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
