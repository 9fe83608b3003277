"""Session settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the library relies on: UTC session clock for instants shown as text,
# adaptive execution for runtime join and partition choices.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Call-site capture for error messages costs several JVM round trips per
    # Column call while plans are built; batch jobs do without it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def ship_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them.

    Python workers then need no installed copy of this package, which keeps
    pandas-backed operators working on executors that only have PySpark.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def build_session(master: str | None = None, app_name: str = "stridewise",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    When the setting is absent on a local master a fresh folder is created and
    installed as the checkpoint folder; on a cluster it must be configured.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="stridewise-checkpoints-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder.rstrip("/")


def fresh_workspace(spark: SparkSession, prefix: str = "stridewise") -> str:
    """A new, unused folder under the shared folder for one job run."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


# Most input that a task gets to sort, in bytes of its files. Landed records take some ten times that in memory.
SORTED_INPUT = 32 * 2**20


def byte_size(text: str) -> int:
    """A size as Spark's settings state it (``134217728b``, ``16m``)."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", text.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """While a table is written: tasks read little each, so that sorting it before the shuffle takes little memory."""
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(byte_size(before), SORTED_INPUT)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
