"""Make this package importable in Spark's Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parents[1]


@cache
def _ship(context) -> None:
    folder = os.path.realpath(tempfile.mkdtemp(prefix="forumlens-package-"))
    context.addPyFile(shutil.make_archive(f"{folder}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name))


def ship_package(spark: SparkSession) -> None:
    """Send the package to the executors, once per Spark application, unless PYTHONPATH already holds it."""
    if str(PACKAGE.parent) not in map(os.path.realpath, os.environ.get("PYTHONPATH", "").split(os.pathsep)):
        _ship(spark.sparkContext)
