"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.session import default_settings
from playmart.storage.files import Location, OwnedFolder

# Shuffle files are never read again once a checkpoint is written. Without this setting, Spark
# keeps them on the executors' disks until the next garbage collection in the driver JVM.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is accessible to all executors and deleted on application exit."""
    return create_owned_scratch_folder(spark, purpose).absolute()


def create_owned_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Like ``create_scratch_folder``, but return a handle so the caller can delete it early.

    The folder is created under the checkpoint directory (``spark.checkpoint.dir``) or, if none is
    set, under the session's SQL warehouse directory, which must also be shared across the cluster.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    folder = OwnedFolder(Location(spark, root), f"playmart-{purpose}")
    folder.remove_at_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to shared storage, and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics.
    """
    return IterationCheckpointer().advance(df)


class IterationCheckpointer:
    """Checkpoints each iteration of an iterative job, keeping only the latest checkpoint.

    When used as a context manager, it also deletes the final checkpoint on exit.
    """

    def __init__(self) -> None:
        self._latest: OwnedFolder | None = None

    def __enter__(self) -> IterationCheckpointer:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._replace(None)

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``. The DataFrame returned by the previous call becomes unreadable."""
        spark = df.sparkSession
        folder = create_owned_scratch_folder(spark, "step")
        path = f"{folder.absolute()}/rows"
        with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path, compression="zstd")
        self._replace(folder)
        return spark.read.schema(df.schema).parquet(path)

    def _replace(self, folder: OwnedFolder | None) -> None:
        if self._latest:
            self._latest.remove()
        self._latest = folder
