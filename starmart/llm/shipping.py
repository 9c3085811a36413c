"""Make this package importable in Spark's Python workers."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import starmart

_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send the package's modules to all executors, once per application.

    Functions that run inside tasks are found by module name there. A package that is itself
    loaded from an archive (``--py-files``) is on the executors already.
    """
    context, home = spark.sparkContext, Path(starmart.__file__).parent
    if context.applicationId in _sent or not home.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="starmart-modules-")) / "starmart-modules.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(home.rglob("*.py")):
            out.write(module, module.relative_to(home.parent))
    context.addPyFile(str(archive))
    _sent.add(context.applicationId)
