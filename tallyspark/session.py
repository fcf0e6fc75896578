"""Session helpers: a tuned local session and the shared folders jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Configuration key naming the folder that published tables and reports go
# to. When unset, jobs write below the session's checkpoint directory.
OUTPUT_DIR_KEY = "tallyspark.output.dir"

# Checkpoint folders made for local sessions that were started without one.
_LOCAL_FALLBACK: dict[int, str] = {}


def build_session(master: str | None = None, app_name: str = "tallyspark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession configured for the jobs of this library.

    UTC session time keeps calendar days of instants stable, AQE coalesces
    small shuffles and splits skewed join partitions, and the UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, creating a local
    one only when none is configured and the session runs in local mode.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder; a missing
    setting there is an error rather than a silent machine-local fallback.
    """
    sc = spark.sparkContext
    configured = (sc.getConf().get("spark.checkpoint.dir", None)
                  or spark.conf.get("spark.checkpoint.dir", None)
                  or _LOCAL_FALLBACK.get(id(sc)))
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        configured = tempfile.mkdtemp(prefix="tallyspark-ckpt-")
        _LOCAL_FALLBACK[id(sc)] = configured
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder that jobs publish into: ``tallyspark.output.dir`` when set,
    else ``tallyspark-output`` inside the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark) + "/tallyspark-output"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the output root for one run."""
    return f"{output_root(spark)}/_scratch/{name}-{uuid.uuid4().hex[:12]}"


def ship_by_value(module) -> None:
    """Pickle the functions of ``module`` by value when they are sent to
    Python workers, so pandas UDFs defined here run on executors where this
    package is not installed."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)
