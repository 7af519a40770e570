"""Make this library importable on Spark executors."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tripflow.storage import write_temp_file

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to executors once per SparkContext, so they don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    with _ship_lock:
        # If the package was imported from an archive, it was already submitted with the job.
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        sc.addPyFile(
            write_temp_file(spark, f"{package_dir.name}-code.zip", buffer.getvalue())
        )
        _shipped_contexts.add(sc)
