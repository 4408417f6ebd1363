"""Make the package importable in Python workers.

Grouped pandas tasks and pandas UDFs are pickled by reference to their module,
so every Python worker must be able to import ``quarry``. The first job of a
Spark application zips the package and adds it with ``addPyFile``, which Spark
copies to every executor.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of the ``quarry`` package to the application's Python path, once per application."""
    sc = spark.sparkContext
    app = sc.applicationId
    with _lock:
        if app in _shipped:
            return
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        root = os.path.dirname(package)
        folder = tempfile.mkdtemp(prefix="quarry-py-")
        path = os.path.join(folder, "quarry.zip")
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
            for dirpath, _, files in os.walk(package):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(dirpath, name)
                        z.write(full, os.path.relpath(full, root))
        sc.addPyFile(path)
        _shipped.add(app)
