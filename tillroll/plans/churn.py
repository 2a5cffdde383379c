"""Churn modelling jobs: from the star schema (or stored tables) to the report.

Model input is one row per customer.  It is checkpointed to the shared folder
once, so ranking, splitting, scaling, fitting and scoring all read the same
stored rows instead of re-aggregating the sales fact for every step.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import asdict
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import enrich as En
from tillroll.operators import features as Ft
from tillroll.operators import model as Md
from tillroll.operators.logistic import Logistic
from tillroll.sources.sinks import overwrite_table, read_back
from tillroll.sources.tables import Star
from tillroll.sources.workspace import pinned


def model_input_from_star(star: Star) -> DataFrame:
    """Model input from the raw star schema, with exact distinct counts."""
    feats = Ft.customer_features(star.fact, star.store, star.product, star.customer, star.promotion, exact_distinct=True)
    return Md.model_input(feats)


def save_model(fitted: Md.ChurnModel, out_dir: str) -> str:
    """Store the fitted model with its feature list and scaling statistics."""
    path = os.path.join(out_dir, "churn_model")
    spark = SparkSession.getActiveSession()
    scaling = {
        "features": list(fitted.scaling.columns),
        "means": list(fitted.scaling.means),
        "scales": list(fitted.scaling.scales),
        "train_rows": fitted.train_rows,
    }
    for name, part in (("model", asdict(fitted.model)), ("scaling", scaling)):
        spark.createDataFrame([(json.dumps(part),)], "value string").coalesce(1).write.mode("overwrite").text(os.path.join(path, name))
    return path


def load_model(spark: SparkSession, out_dir: str) -> Md.ChurnModel | None:
    """A model stored by ``save_model``, or None when there is none."""
    path = os.path.join(out_dir, "churn_model")
    if not all(_exists(spark, os.path.join(path, name, "_SUCCESS")) for name in ("model", "scaling")):
        return None
    stored, meta = (json.loads(spark.read.text(os.path.join(path, name)).first()[0]) for name in ("model", "scaling"))
    model = Logistic(**stored | {"coefficients": tuple(stored["coefficients"])})
    scaling = Md.Scaling(tuple(meta["features"]), tuple(meta["means"]), tuple(meta["scales"]))
    return Md.ChurnModel(model, scaling, int(meta["train_rows"]))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the input files' names, sizes and modification times, listed by Spark."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    mark = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
    return hashlib.sha1(str(files.agg(F.count("*"), F.sum(mark)).first()).encode()).hexdigest()[:16]


@cache
def code_version() -> str:
    """Digest of the operators' source, so that stored results do not outlive a changed formula."""
    parts = [
        f.read_bytes()
        for package in ("tillroll.functions", "tillroll.operators", "tillroll.plans")
        for f in sorted(resources.files(package).iterdir(), key=lambda f: f.name)
        if f.name.endswith(".py")
    ]
    return hashlib.sha1(b"".join(parts)).hexdigest()[:8]


def stored_once(spark: SparkSession, path: str, build) -> DataFrame:
    """Read the table at ``path``, writing it from ``build()`` first if absent.

    Callers key ``path`` by a digest of the inputs, so a stored table is only
    reused for the very inputs it was built from.
    """
    if not _exists(spark, os.path.join(path, "_SUCCESS")):
        df = build()
        overwrite_table(df, path)
        return read_back(spark, path, schema=df.schema)
    return read_back(spark, path)


def fitted_model(spark: SparkSession, inputs: DataFrame, labels: DataFrame, registry: str) -> Md.ChurnModel:
    """The churn model for these inputs: loaded from ``registry`` or fitted and stored."""
    found = load_model(spark, registry)
    if found is not None:
        return found
    fitted = Md.train_churn_model(inputs, labels)
    save_model(fitted, registry)
    return fitted


def report_with_artifacts(spark: SparkSession, inputs: DataFrame, out_dir: str) -> DataFrame:
    """Run the churn report and keep the model and its ordered coefficients."""
    report, fitted = Md.churn_model_report(inputs)
    save_model(fitted, out_dir)
    overwrite_table(Md.feature_coefficients(spark, fitted), os.path.join(out_dir, "churn_coefficients"))
    return report


def churn_model_report(spark: SparkSession, star: Star, out_dir: str) -> DataFrame:
    return report_with_artifacts(spark, pinned(model_input_from_star(star)), out_dir)


def churn_end_to_end(spark: SparkSession, star: Star, out_dir: str, files_per_date: int = 1) -> DataFrame:
    """Enrich, store, build features from the stored table, store, then report.

    Each stored table is replaced whole and read back before the next step,
    so a rerun after a stop rewrites both and gives the same splits.
    """
    wide = En.enrich_sales(star.fact, star.store, star.product, star.customer, star.promotion)
    wide_path = overwrite_table(wide, os.path.join(out_dir, "fact_sales_enriched"), "transaction_date", files_per_date)
    stored_wide = read_back(spark, wide_path, schema=wide.schema)
    feats = Ft.features_from_enriched(stored_wide)
    feats_path = overwrite_table(feats, os.path.join(out_dir, "ml_customer_features"))
    stored_feats = read_back(spark, feats_path, schema=feats.schema)
    inputs = pinned(Md.model_input(stored_feats))
    return report_with_artifacts(spark, inputs, out_dir)


def recency_scores(fact: DataFrame) -> DataFrame:
    """Stored 60-day label against minus the line count (fewer lines, likelier churn)."""
    lines = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        (-F.count("*")).alias("score"), F.max("transaction_date").alias("_last")
    )
    days = F.datediff("snapshot_date", "_last")
    return lines.crossJoin(F.broadcast(Ft.snapshot_date(fact))).select(
        "customer_id", (days > Ft.CHURN_DAYS).cast("int").alias("churn_label"), "score"
    )
