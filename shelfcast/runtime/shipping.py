"""Distribute the library to executors so that their Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from shelfcast.runtime import files
from shelfcast.runtime.scratch import application_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_lock = threading.Lock()
_shipped_application_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's modules and distribute them to every executor, once per application.

    No-op if the library was loaded from an archive, as ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_application_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                entry_name = module_path.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(entry_name, module_path.read_bytes())
        archive_path = files.join(application_folder(spark), "shelfcast-modules.zip")
        files.write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, archive_path))
        _shipped_application_ids.add(sc.applicationId)
