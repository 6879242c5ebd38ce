"""Distribute this package to the executors for steps that run Python code on them."""

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

import tallybin
from tallybin.sources.storage import application_folder, write_bytes

_ARCHIVE_NAME = f"tallybin-{uuid.uuid4().hex}.zip"
_distribution_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Zip this package and add it to the executors' Python path.

    Does nothing if the package was already added or was imported from an archive that Spark distributes itself.
    """
    package_dir = Path(tallybin.__file__).parent
    sc = spark.sparkContext
    with _distribution_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        archive_path = f"{application_folder(spark)}/{_ARCHIVE_NAME}"
        write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)
