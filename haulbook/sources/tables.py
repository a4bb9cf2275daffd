"""Readers for the marketplace tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from haulbook.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_files(root: str, name: str) -> str:
    """A pattern for the files of one table, whether it is stored as one file or as a folder of them.

    Streams need it: they accept a folder or a pattern, but not the path of a single file.
    """
    return table_path(root, f"{{{name}}}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, stable types)."""
    return spark.read.schema(schemas.schema(name)).parquet(table_path(root, name))


def read_optional(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table if it exists, else an empty frame with the declared schema."""
    path = table_path(root, name)
    if path.startswith(("/", "file:")) and not os.path.exists(path.removeprefix("file:")):
        return spark.createDataFrame([], schemas.schema(name))
    try:
        return read_table(spark, root, name)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schemas.schema(name))
        raise


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).jobs``.

    ``frames`` supplies tables as DataFrames instead (for tables built in
    memory); with ``frames`` and no ``root``, a table not supplied is empty.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames=None):
        self.spark = spark
        self.root = root
        self._frames = dict(frames or {})
        self._cache: dict[str, DataFrame] = {}
        self._rows: dict[str, int] = {}

    def rows(self, name: str) -> int:
        """Row count of a table, measured once per accessor."""
        if name not in self._rows:
            self._rows[name] = getattr(self, name).count()
        return self._rows[name]

    def has(self, name: str) -> bool:
        """Whether an optional table is present (required tables always are)."""
        if name in self._frames:
            return True
        if self.root is None:
            return False
        if name in schemas.TABLES[:12]:
            return True
        path = table_path(self.root, name)
        if path.startswith(("/", "file:")):
            return os.path.exists(path.removeprefix("file:"))
        return read_optional(self.spark, self.root, name).limit(1).count() > 0

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.DDL:
            raise AttributeError(name)
        if name not in self._cache and name in self._frames:
            self._cache[name] = self._frames[name]
        if name not in self._cache and self.root is None:
            self._cache[name] = self.spark.createDataFrame([], schemas.schema(name))
        if name not in self._cache:
            required = name in schemas.TABLES[:12]
            reader = read_table if required else read_optional
            self._cache[name] = reader(self.spark, self.root, name)
        return self._cache[name]
