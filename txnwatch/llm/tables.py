"""Readers of the corpus tables and small helpers the operators share."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.config import fresh_folder


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def release_memory() -> None:
    """Hand freed memory back to the system.  Allocators keep it otherwise, for as long as a Python
    worker lives, and a worker goes on to serve the tasks of later steps."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def releasing(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``step`` over a task's batches, which leaves no freed memory behind in its worker."""
    @wraps(step)
    def released(batches: Iterator) -> Iterator:
        yield from step(batches)
        release_memory()

    return released


def unused(df: DataFrame, *names: str) -> list[str]:
    """For each name, one that no column of ``df`` has (Spark compares names without case)."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found


def beside(df: DataFrame, other: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """``other`` under column names that ``df`` lacks, ready to be joined, and its columns by their old names."""
    names = unused(df, *other.columns)
    return other.toDF(*names), {old: F.col(new) for old, new in zip(other.columns, names)}


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    df.write.parquet(path)
    # Spark deletes a shuffle's files once the driver's garbage collector finds it unused, which may
    # take half an hour.  Many steps' files would fill the disks by then.
    spark._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: later steps neither recompute
    it nor depend on the executors that made it, and shuffles of earlier steps are dropped."""
    return _written(df, fresh_folder(df.sparkSession, label))


class WorkTables:
    """Intermediate tables of one operator, removed together once their last reader has written."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def stored(self, df: DataFrame, label: str) -> DataFrame:
        path = fresh_folder(self.spark, label)
        self.paths.append(path)
        return _written(df, path)

    def remove(self) -> None:
        while self.paths:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop())
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
