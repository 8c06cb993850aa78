"""An append-only, versioned table folder.

Each rewrite of the table is written as a new ``version=<n>`` sub-folder under the table
root, and readers take the highest version.  Rewriting "in place" therefore never deletes
or overwrites files: a failed rewrite leaves the previous version current, and old versions
stay until whoever owns the folder prunes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def current_version(spark: SparkSession, root: str) -> int | None:
    """The highest version whose write has finished, which its ``_SUCCESS`` file tells.  A version
    may be without rows."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/version=*/_SUCCESS")
    files = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return max((int(f.getPath().getParent().getName().removeprefix("version=")) for f in files or []), default=None)


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/version={version}")


def commit(df: DataFrame, root: str, base_version: int | None) -> int:
    """Write ``df`` as the version after ``base_version`` (the one it was derived from)."""
    version = 0 if base_version is None else base_version + 1
    df.write.mode("errorifexists").parquet(f"{root}/version={version}")
    return version
