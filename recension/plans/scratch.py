"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from recension.plans.sizes import is_small
from recension.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="recension-"))
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession) -> Location:
    """Return a unique path under the checkpoint directory."""
    return Location(spark, get_checkpoint_dir(spark)) / f"recension-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet under the checkpoint directory and read it back.

    Unlike a checkpoint, the result is compressed, has size statistics and supports column pruning.
    """
    return _write_and_reload(rows, new_scratch_location(rows.sparkSession))


def _write_and_reload(rows: DataFrame, location: Location) -> DataFrame:
    rows.write.parquet(str(location))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(location))


class ScratchSpace:
    """A per-job directory for intermediate tables, created on first use and deleted when the job ends."""

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_location(spark)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame like `stored`, but only for the duration of the job."""
        return _write_and_reload(rows, self._folder / uuid.uuid4().hex)

    def measured(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame unless it is already estimated to be small.

        Spark may greatly overestimate its size, and accurate statistics can make it eligible for broadcast.
        """
        return rows if is_small(rows) else self.keep(rows)
