"""Shared working storage that is accessible to all executors and survives executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, when

logger = logging.getLogger(__name__)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="scanward-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if set, otherwise a unique run directory under the shared root."""
    resolved_dir = (
        output_dir or f"{get_shared_root(spark)}/scanward-run-{uuid.uuid4().hex}"
    )
    logger.info("writing to %s", resolved_dir)
    return resolved_dir


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch directory path under the shared root and delete the directory on exit."""
    scratch_dir = f"{get_shared_root(spark)}/scanward-scratch-{uuid.uuid4().hex}"
    try:
        yield scratch_dir
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared root, truncating its lineage."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def materialize_counting(
    frame: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize `frame` and count the rows matching each condition, using observed metrics to avoid an extra job."""
    observation = Observation()
    # Avoid `count_if`: it adds and then drops a column for its condition, and both projections copy the whole row.
    metrics = [
        count(when(condition, 1)).alias(name) for name, condition in conditions.items()
    ]
    return materialize(frame.observe(observation, *metrics)), observation.get


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that a small write does not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
