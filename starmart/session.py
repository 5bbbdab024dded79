"""Session helpers: the shared scratch folder, checkpointing and UTC handling.

Jobs that cut lineage or write intermediate tables use the folder named by the session's
``spark.checkpoint.dir``.  On a cluster that setting must point at shared storage; the
library never invents a machine-local folder there.  Only a ``local[...]`` session with the
setting unset gets a fresh temporary folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for an unset local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder on shared storage"
            )
        configured = tempfile.mkdtemp(prefix="starmart-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/starmart-{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def session_time_zone(spark: SparkSession) -> str:
    """The session time zone, in which month() and year() read timestamps."""
    return spark.conf.get("spark.sql.session.timeZone") or os.environ.get("TZ", "UTC")


def utc_wall_clock(ts: Column, spark: SparkSession) -> Column:
    """Shift an instant so that month()/year() in the session time zone read its UTC values."""
    tz = session_time_zone(spark)
    if tz in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        return ts
    return F.to_utc_timestamp(ts, tz)


def utc_instant(iso_utc: str) -> Column:
    """A timestamp literal for a UTC wall-clock time such as ``2017-01-01 00:00:00``."""
    from datetime import datetime, timezone

    moment = datetime.fromisoformat(iso_utc).replace(tzinfo=timezone.utc)
    return F.timestamp_seconds(F.lit(int(moment.timestamp())))
