"""Session-level helpers: the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import logging
import tempfile

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Reliable checkpoints and intermediate tables go there, never to a
    machine-local temporary folder.  The SparkContext is pointed at it when
    only the configuration names it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None:
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a folder that every "
                    "executor can reach before running this job"
                )
            # Single-machine session with no shared folder named: use a fresh private one.
            configured = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
            _log.warning("spark.checkpoint.dir unset in a local session; using %s", configured)
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return configured or current.rsplit("/", 1)[0]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder.

    Used where a plan is consumed twice and must give the same rows both times
    (sampled range bounds, ids assigned by position).  The checkpoint survives
    the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
