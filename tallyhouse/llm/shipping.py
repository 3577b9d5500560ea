"""Make this library importable in the executors' Python workers, whether or not it is installed there."""

import io
import uuid
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

import tallyhouse
from tallyhouse.session import shared_folder
from tallyhouse.sources.folders import Folder

_shipped_application_ids: set[str] = set()
_lock = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship the zipped package to executors via shared storage, once per application, unless loaded from an archive."""
    sc = spark.sparkContext
    package_dir = Path(tallyhouse.__file__).parent
    with _lock:
        if sc.applicationId in _shipped_application_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        staging_dir = Folder(spark, shared_folder(spark)).temporary_child()
        zip_name = f"tallyhouse-{uuid.uuid4().hex}.zip"
        staging_dir.write_bytes(zip_name, zip_buffer.getvalue())
        sc.addPyFile(staging_dir.child(zip_name).absolute_path())
        _shipped_application_ids.add(sc.applicationId)
