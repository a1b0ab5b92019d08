"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tableferry.sources.files import HadoopFiles

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

# Performance tuning only; these settings do not affect results.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tableferry").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tableferry-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared storage with ``DataFrame.checkpoint`` so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, giving Spark accurate size statistics.

    A checkpoint retains its plan's size estimate, which iterative joins would square on every iteration.
    """
    return _materialize(df, new_scratch_path(df.sparkSession, "rows"))


class ScratchSpace:
    """Context manager that stores a job's intermediate tables in the shared folder and deletes them on exit.

    Any results the job returns must be written elsewhere before the ``with`` block ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._files = HadoopFiles(spark)
        self.folder = self._files.fresh_folder(f"{get_shared_folder(spark)}/scratch")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.discard(self.folder)

    def written(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet in this scratch space and read it back."""
        return _materialize(df, f"{self.folder}/{uuid.uuid4().hex}")


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
