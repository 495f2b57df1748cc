"""Session setup and the shared working folder.

Every job runs with the session time zone pinned to UTC: epoch milliseconds and
``yyyyMMdd`` dates are read as UTC instants, and calendar parts are taken in UTC.

Jobs that write intermediate or output tables put them under the shared folder named
by ``spark.checkpoint.dir`` (the same folder ``DataFrame.checkpoint`` uses), so that
they survive the loss of an executor. Only when that setting is absent, as in a
local test run, a folder of our own is created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# More than the days of a month or the seasons of an archive.
OPEN_FILES = 100
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "tesserae",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(_DEFAULTS)
    settings["spark.driver.memory"] = driver_memory
    settings["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all calendar logic assumes it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Settings that every job relies on, whoever built the session.

    Rows written to partition folders go to up to ``OPEN_FILES`` open files per task. By
    default each task sorts its rows by folder first, which spills large tables to disk.
    """
    if spark.conf.get(_OPEN_FILES, None) != str(OPEN_FILES):
        spark.conf.set(_OPEN_FILES, OPEN_FILES)
    return use_utc(spark)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``; when unset, a folder of our own is created
    and registered as the checkpoint folder for the rest of the session.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    base = tempfile.mkdtemp(prefix="tesserae-")
    sc.setCheckpointDir(base)
    return base


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the shared folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_dir(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Pandas UDFs defined in this package then run on executors that do not have the
    package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
