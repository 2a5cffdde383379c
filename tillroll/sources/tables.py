"""Readers for the star schema.

``read_table`` checks the stored schema against the declared one and then reads
with the declared schema, so a drifted file fails fast.  ``Star`` bundles the
five tables that the metric operators take as arguments.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schema import SCHEMAS, same_columns


class SchemaMismatch(ValueError):
    """A delivered file does not carry the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    """Location of a table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema, failing on drift."""
    declared = SCHEMAS[name]
    found = spark.read.parquet(path).schema
    if not same_columns(found, declared):
        raise SchemaMismatch(
            f"{name} at {path}: expected {declared.simpleString()}, found {found.simpleString()}"
        )
    return spark.read.schema(declared).parquet(path)


def check_files(spark: SparkSession, path: str, name: str) -> None:
    """Fail if any single file at ``path`` lacks a declared column, adds one or changes a type.

    A whole folder is read with one schema, which would turn a column that is
    missing from some files into nulls.  Only file footers are read, by Spark.
    """
    files = [unquote(f) for f in spark.read.parquet(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        found = list(pool.map(lambda f: spark.read.parquet(f).schema, files))
    for file, schema in zip(files, found, strict=True):
        if not same_columns(schema, SCHEMAS[name]):
            raise SchemaMismatch(f"{name} in {file}: expected {SCHEMAS[name].simpleString()}, found {schema.simpleString()}")


def named_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A catalogue table with its declared columns and types, failing on drift.

    Partition columns come last in a catalogue table, so order is not checked.
    """
    declared, found = SCHEMAS[name], spark.table(f"{database}.{name}")
    if {f.name: f.dataType for f in found.schema} != {f.name: f.dataType for f in declared}:
        raise SchemaMismatch(f"{database}.{name}: expected {declared.simpleString()}, found {found.schema.simpleString()}")
    return found.select(*declared.names)


@dataclass(frozen=True)
class Star:
    """The four dimensions and the sales fact."""

    fact: DataFrame
    store: DataFrame
    product: DataFrame
    customer: DataFrame
    promotion: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Star":
        """The tables stored in a folder."""
        return cls._of(lambda name: read_table(spark, table_path(folder, name), name))

    @classmethod
    def named(cls, spark: SparkSession, database: str) -> "Star":
        """The tables that a catalogue database holds under their own names."""
        return cls._of(lambda name: named_table(spark, database, name))

    @classmethod
    def _of(cls, table: Callable[[str], DataFrame]) -> "Star":
        return cls(
            fact=table("fact_sales"),
            store=table("dim_store"),
            product=table("dim_product"),
            customer=table("dim_customer"),
            promotion=table("dim_promotion"),
        )
