"""Make the library importable in the executors' Python workers, whether or not it is installed there."""

import io
import zipfile
from functools import lru_cache
from importlib import resources

from pyspark import SparkContext
from pyspark.sql import SparkSession

from armazem.storage import folders


def ship_library() -> None:
    """Distribute the library source to the active session's executors via shared storage, once per SparkContext."""
    _add_library_to_context(SparkSession.active().sparkContext)


@lru_cache(maxsize=1)
def _add_library_to_context(context: SparkContext) -> None:
    zip_buffer = io.BytesIO()
    pending = [("armazem", resources.files("armazem"))]
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    spark = SparkSession.active()
    path = folders.qualify_path(spark, f"{folders.work_folder(spark, 'library')}.zip")
    folders.write_bytes(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)
