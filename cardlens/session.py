"""Session helpers: building a session and finding shared scratch space.

Jobs that must write intermediate tables (checkpoints, keyed stores, stream
state) put them under ``spark.checkpoint.dir``, the folder a cluster shares
between executors. When the setting is missing and Spark runs in local mode (a
developer laptop or a test), a private folder is created and registered as the
checkpoint folder; on a cluster a missing setting is an error, because a
machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cardlens") -> SparkSession:
    """Session with the settings the library is tuned for (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up in local mode if absent."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate tables "
            "need a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="cardlens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root}/cardlens/{job}/{uuid.uuid4().hex}"
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back. Unlike a cached
    table it outlives lost executors and takes none of their disks."""
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set = set()


def ensure_workers_import(spark: SparkSession) -> None:
    """Make ``cardlens`` importable by Python workers of a local session, and let each use one core.

    Jobs that run NumPy inside tasks pickle functions of this package by
    reference. On a cluster the package is installed on the executors; in local
    mode the driver's source folder may not be on the workers' path, so the
    package is zipped once per session and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    # Tasks fill all cores already. Matrix products with threads of their own only get in each other's way.
    sc.environment.setdefault("OMP_NUM_THREADS", "1")
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="cardlens-pkg-")
    archive = os.path.join(folder, "cardlens.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
