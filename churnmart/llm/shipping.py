"""Distribution of this library to executors that do not have it installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from churnmart.runtime import new_scratch_path
from churnmart.sources.files import FileSystemClient

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library source to all current and future executors, once per application.

    This is a no-op when running from an archive, which `--py-files` has already distributed.
    """
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    fs = FileSystemClient(spark, path)
    fs.create(path, buffer.getvalue())
    sc.addPyFile(fs.absolute(path))
    _shipped_contexts.add(sc)
