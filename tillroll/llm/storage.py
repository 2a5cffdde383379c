"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.sources.workspace import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
