"""Distribute the library to Spark's Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from actiontally.files import HadoopFileSystem
from actiontally.workspace import make_unique_path

_ARCHIVE_NAME = "actiontally.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship the library to the executors, unless already added by ``--py-files`` or a prior call."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if not package_dir.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        path = f"{make_unique_path(spark, 'library')}/{_ARCHIVE_NAME}"
        sc.addPyFile(HadoopFileSystem(spark, path).create(path, buffer.getvalue()))
