"""Distribute this package to the executors so that Python workers can import it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from staypipe.filesystem import FileSystem
from staypipe.scratch import create_scratch_folder

_PACKAGE = Path(__file__).parent
_ARCHIVE = "staypipe-modules.zip"


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to all current and future executors, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_scratch_folder(spark, 'modules')}/{_ARCHIVE}"
    fs = FileSystem(spark, path)
    fs.write(path, buffer.getvalue())
    sc.addPyFile(fs.qualified(path))
