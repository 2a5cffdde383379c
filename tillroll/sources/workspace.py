"""Where jobs keep the tables they store and the state of their streams.

This is the shared folder named by ``spark.checkpoint.dir`` or set with
``SparkContext.setCheckpointDir``.  A session that runs on one machine only and
names neither (a laptop or a test) gets a fresh local folder.  A session with
several machines and no shared folder is refused: every executor would write
to its own disk and later reads would miss those rows.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """A session on several machines names no folder that all of them share."""


def _one_machine(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder, also set as its checkpoint folder."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.getCheckpointDir():
        if not _one_machine(sc.master):
            raise NoSharedFolder(
                f"master {sc.master} runs on several machines: set spark.checkpoint.dir to a folder they share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return str(sc.getCheckpointDir()).rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """Folder for one job's stored tables and stream progress."""
    return os.path.join(shared_dir(spark), "tillroll", job)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the tables of one run of a job.

    No run writes where another did, so earlier results stay readable and an
    interrupted run leaves them as they were.  Old runs are kept until their
    owner clears them.
    """
    return os.path.join(job_dir(spark, job), uuid.uuid4().hex)


def pinned(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and return the stored copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
