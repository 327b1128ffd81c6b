"""Session setup for sending text and code to Python workers. Operators never modify the session themselves."""

import io
import zipfile
from contextvars import Context
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import halfstar
from halfstar.sources.files import create_file, qualify_path
from halfstar.sources.scratch import scratch_path

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = (
    4_000_000  # Just under a multiple of the chunk size, to avoid a tiny trailing chunk
)

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Call `ship_library`, and set `ARROW_BATCH_CONFIG_KEY` to `BATCH_BYTES` unless it is already configured.

    By default Spark sends batches of up to 64 MB, and both the JVM and Python hold several off-heap copies of each.
    """
    ship_library(spark)
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, BATCH_BYTES)


def ship_library(spark: SparkSession) -> None:
    """Distribute the package to the executors once per application. No-op if loaded from a ``--py-files`` zip."""
    package_dir = Path(halfstar.__file__).parent
    sc = spark.sparkContext
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                str(source_file.relative_to(package_dir.parent)),
                source_file.read_bytes(),
            )
    # Create the path outside any scratch scope, because executors added later still need to fetch the file.
    zip_path = Context().run(scratch_path, spark, "library") + ".zip"
    create_file(spark, zip_path, buffer.getvalue())
    sc.addPyFile(qualify_path(spark, zip_path))
    _shipped_contexts.add(sc)
