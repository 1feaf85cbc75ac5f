"""Versioned Parquet tables in a warehouse folder.

Parquet files cannot be updated in place, and Spark refuses to overwrite a
table it is reading. So each write of a table goes to a new version folder
``<root>/<table>/v=<n>``; a version becomes current when its ``_SUCCESS``
marker exists, and readers take the newest complete version. Older versions
stay readable until the operator removes them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def full_path(spark: SparkSession, path: str) -> str:
    """A path with its file system, as Spark reports those of files."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``; missing nullable columns become NULL."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class TableStore:
    """A folder of versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        """Complete versions of a table, oldest first."""
        fs, p = _fs(self.spark, self._table_dir(name))
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            m = _VERSION.match(status.getPath().getName())
            if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def path(self, name: str, version: int | None = None) -> str:
        if version is None:
            known = self.versions(name)
            if not known:
                raise FileNotFoundError(f"table {name} has no version in {self.root}")
            version = known[-1]
        return f"{self._table_dir(name)}/v={version}"

    def read(self, name: str, schema: T.StructType | None = None,
             version: int | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name, version))
        if schema is not None:
            df = df.select(*schema.fieldNames())
        return df

    def read_parts(self, name: str, schema: T.StructType, before: str, since: str = "") -> DataFrame:
        """Rows of an append-only table from the parts named from ``since`` on and before ``before``.

        An empty table when nothing was appended yet.
        """
        base = f"{self._table_dir(name)}/v=0"
        if not path_exists(self.spark, f"{base}/_SUCCESS"):
            return self.spark.createDataFrame([], schema)
        part_schema = T.StructType(schema.fields + [T.StructField("part", T.StringType())])
        df = self.spark.read.schema(part_schema).option("basePath", base).parquet(base)
        return df.where((F.col("part") >= since) & (F.col("part") < before)).select(*schema.fieldNames())

    def write(self, name: str, df: DataFrame, schema: T.StructType | None = None,
              version: int | None = None) -> int:
        """Write ``df`` as a new version and return its number.

        Passing ``version`` makes the write idempotent: a version that is
        already complete is left as it is (used by replayed stream batches).
        """
        if schema is not None:
            df = conform(df, schema)
        if version is None:
            known = self.versions(name)
            version = (known[-1] + 1) if known else 0
        elif version in self.versions(name):
            return version
        df.write.mode("overwrite").parquet(f"{self._table_dir(name)}/v={version}")
        return version

    def append_new(self, name: str, df: DataFrame, schema: T.StructType, key: str) -> None:
        """Append the rows whose ``key`` no stored row of an append-only table has."""
        stored = self.read_parts(name, schema, before="~").select(key)
        self.append(name, conform(df, schema).join(stored, key, "left_anti"), schema)

    def append(self, name: str, df: DataFrame, schema: T.StructType | None = None,
               part: str | None = None) -> None:
        """Append rows to an append-only table kept as parts of version 0.

        A named ``part`` is written once: a replayed append is a no-op.
        """
        if schema is not None:
            df = conform(df, schema)
        base = f"{self._table_dir(name)}/v=0"
        target = f"{base}/part={part if part is not None else uuid.uuid4().hex}"
        if path_exists(self.spark, f"{target}/_SUCCESS"):
            return
        df.write.mode("overwrite").parquet(target)
        fs, p = _fs(self.spark, f"{base}/_SUCCESS")
        if not fs.exists(p):
            fs.create(p).close()
