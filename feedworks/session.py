"""Session defaults and the shared work folder used for job outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC event times, adaptive execution with
# runtime skew splitting, and broadcast decisions made on measured sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_LOCAL_WORK_DIR: dict[int, str] = {}


def build_session(app_name: str = "feedworks", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key in ("spark.sql.session.timeZone",
                "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, DEFAULT_CONF[key])


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold one SQL setting at ``value`` for the jobs run inside the block."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    This is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a private folder of its own, which is also
    installed as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_WORK_DIR:
        folder = tempfile.mkdtemp(prefix="feedworks-")
        sc.setCheckpointDir(folder)
        _LOCAL_WORK_DIR[key] = sc.getCheckpointDir() or folder
    return _LOCAL_WORK_DIR[key].rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work folder."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, in whatever store it lies."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(hpath) and files.getFileStatus(hpath).isDirectory()


STAGES = "_stages"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the work folder and read it back.

    This cuts the lineage like a reliable checkpoint, with a single job that
    also collects any metrics observed on ``df``.  ``stage_path`` gives the
    folder, which ``drop_stage`` removes once nothing reads it any more.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, STAGES)}-{name}"
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    _STAGE_PATHS[id(out)] = path
    return out


_STAGE_PATHS: dict[int, str] = {}


def stage_path(staged: DataFrame) -> str | None:
    return _STAGE_PATHS.get(id(staged))


def drop_stage(staged: DataFrame) -> None:
    """Delete the folder written by ``materialize`` for ``staged`` (and only such a folder)."""
    path = _STAGE_PATHS.pop(id(staged), None)
    if path is None or f"/{STAGES}/" not in path:
        return
    spark = staged.sparkSession
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)
