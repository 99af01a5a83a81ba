"""Make the package importable by the Python workers of a session.

Operators that run Python on executors (grouped pandas functions and Arrow
UDFs) pickle references to functions of this package. The workers therefore
need the package; ``ship_package`` zips it once per driver process and adds
it to the session with ``addPyFile``, as ``--py-files`` would.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_lock = threading.Lock()
_zip_path: str | None = None
_shipped: set[int] = set()


def _package_zip() -> str:
    global _zip_path
    if _zip_path is None:
        root = os.path.dirname(os.path.abspath(__file__))
        parent = os.path.dirname(root)
        fd, path = tempfile.mkstemp(prefix="caudal-", suffix=".zip")
        os.close(fd)
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(root):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, parent))
        _zip_path = path
    return _zip_path


def ship_package(spark: SparkSession) -> None:
    """Add this package to the session's Python path on every executor, once."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    with _lock:
        if key in _shipped:
            return
        sc.addPyFile(_package_zip())
        _shipped.add(key)
