"""Make this library importable in the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from ratebreaker.storage.scratch import create_persistent_folder

_PACKAGE = Path(__file__).parents[1]

_lock = threading.Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it to the executors, once per application.

    Skipped if the library was loaded from an archive, as `--py-files` has already distributed it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                name = module.relative_to(_PACKAGE.parent).as_posix()
                archive.writestr(name, module.read_bytes())
        folder = create_persistent_folder(spark, "code")
        target = folder / f"{folder.name}.zip"
        target.create_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri)
        _shipped_contexts.add(spark.sparkContext)
