"""Distribute the package to executors so that Python tasks can import it."""

from __future__ import annotations

import io
from contextvars import Context
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

import clicktrail
from clicktrail.sources.storage import scratch

_ship_lock = Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package as a zip so executors can import the kernels even if it is installed only on the driver."""
    sc = spark.sparkContext
    package_dir = Path(clicktrail.__file__).parent
    with _ship_lock:
        if sc not in _shipped_contexts and package_dir.is_dir():
            buffer = io.BytesIO()
            with ZipFile(
                buffer, "w", ZIP_DEFLATED, strict_timestamps=False
            ) as zip_file:
                for module_path in package_dir.rglob("*.py"):
                    zip_file.write(
                        module_path, module_path.relative_to(package_dir.parent)
                    )
            # Use an empty Context so the folder outlives the current job: executors added later also fetch the archive.
            archive = Context().run(scratch, spark) / "clicktrail-kernels.zip"
            archive.write_bytes(buffer.getvalue())
            sc.addPyFile(archive.qualified())
            _shipped_contexts.add(sc)
