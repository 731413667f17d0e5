"""Distribute this library to executors so that tasks can import it without installing it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from playmart.storage.scratch import create_owned_scratch_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package to scratch storage and ship it to the executors, once per SparkContext."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        scratch_dir = create_owned_scratch_folder(spark, "code")
        zip_path = scratch_dir / f"{scratch_dir.name}.zip"
        zip_path.write_new(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.absolute())
        _shipped_contexts.add(spark.sparkContext)
