"""Writing tables so that new data takes the place of old data, and nothing is deleted.

New files are complete before readers see them: they are written to a hidden folder beside the
table and then moved into place.  What they replace is moved to the hidden folder
``_replaced``, where it stays until you remove it.  Any Parquet or CSV reader of the table
therefore finds one current copy and scans nothing else.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


class _Files:
    """The file system that holds a path, local or shared."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def folders(self, pattern: str) -> list[str]:
        """Names of the visible folders that fit."""
        found = self._system.globStatus(self._path(pattern)) or []
        return [s.getPath().toString() for s in found if s.isDirectory() and not s.getPath().getName().startswith("_")]

    def move(self, source: str, target: str) -> None:
        self._system.mkdirs(self._path(posixpath.dirname(target)))
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))


def _swap(files: _Files, new: str, current: str, aside: str) -> None:
    if files.exists(current):
        files.move(current, aside)
    files.move(new, current)


def _run_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def replace_tables(tables: Mapping[str, DataFrame], fmt: str = "parquet") -> None:
    """Write each frame to its folder in place of what is there; all are written before the first is replaced."""
    run = _run_id()
    place = lambda path, kind: posixpath.join(posixpath.dirname(path.rstrip("/")), kind, run, posixpath.basename(path.rstrip("/")))
    for path, df in tables.items():
        df.write.format(fmt).options(**{"header": True} if fmt == "csv" else {}).save(place(path, "_incoming"))
    for path, df in tables.items():
        _swap(_Files(df.sparkSession, path), place(path, "_incoming"), path.rstrip("/"), place(path, "_replaced"))


def replace_partitions(df: DataFrame, path: str, parts: Sequence[str]) -> None:
    """Write ``df`` so that each partition it holds replaces the stored one; others stay, and so do all if it is empty."""
    run, path = _run_id(), path.rstrip("/")
    incoming = f"{path}/_incoming/{run}"
    df.write.partitionBy(*parts).parquet(incoming)
    files = _Files(df.sparkSession, path)
    for new in files.folders(incoming + "/*=*" * len(parts)):
        part = new[new.index(run) + len(run):]
        _swap(files, new, path + part, f"{path}/_replaced/{run}{part}")


def read_stored(spark: SparkSession, path: str, schema: StructType, parts: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """The stored rows as ``schema``, or those that ``where`` picks by partition columns; none if nothing was written yet."""
    added = [StructField(name, StringType()) for name in parts if name not in schema.fieldNames()]
    try:
        rows = spark.read.schema(StructType([*schema.fields, *added])).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return rows.where(F.lit(True) if where is None else where).select(*schema.fieldNames())
