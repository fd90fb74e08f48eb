"""Distributes this package to the executors and runs its functions and data sources there."""

from __future__ import annotations

import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paceline.session import get_unique_work_dir
from paceline.sources.filesystem import Folder

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "paceline-tasks.zip"
_SHIPPING_LOCK = threading.Lock()
_BATCH_BYTES = 2**23
_ROW_BYTES = 2**9

Record = dict[str, Any]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source_file.relative_to(_PACKAGE_DIR.parent)),
                    source_file.read_bytes(),
                )
        folder = Folder(spark, get_unique_work_dir(spark, "code"))
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(folder.join(_ARCHIVE_NAME))


def map_rows(
    df: DataFrame, func: Callable[[Record], Iterable[Record]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over rows that each describe a file or file block.

    Output records are emitted in Arrow batches of bounded size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for record in (
            out for batch in batches for row in batch.to_pylist() for out in func(row)
        ):
            buffer.append(record)
            buffer_bytes += _ROW_BYTES + sum(
                len(v) for v in record.values() if isinstance(v, bytes)
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def register_source(
    spark: SparkSession, source: type[DataSource], *helpers: Callable
) -> None:
    """Register a streaming source along with the ``helpers`` it calls from this package.

    Spark runs the source in a process that cannot import shipped files, so its code is pickled
    by value.
    """
    modules = {sys.modules[obj.__module__] for obj in (source, *helpers)}
    # Spark looks up Python sources in the calling thread's active session.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    with _SHIPPING_LOCK, ExitStack() as stack:
        for module in modules:
            cloudpickle.register_pickle_by_value(module)
            stack.callback(cloudpickle.unregister_pickle_by_value, module)
        spark.dataSource.register(source)
