"""Customer segments by what they buy."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import bounded_broadcast
from tillroll.sources.workspace import pinned

#: Starts of the clustering; the closest fit is kept.
SEEDS = (1, 2, 3, 4)


def customer_segments(fact: DataFrame, product: DataFrame, segments: int = 5, seeds: tuple[int, ...] = SEEDS) -> DataFrame:
    """Each customer's segment by the categories of their lines, 1 being the largest.

    Customers with equal profiles are clustered as one weighted row.
    ``top_category`` stands out most in the segment against all customers.
    """
    names = sorted(r.category for r in product.select("category").distinct().collect())
    lines = fact.where("customer_id is not null").join(bounded_broadcast(product.select("product_id", "category")), "product_id")
    counts = lines.groupBy("customer_id").agg(F.count("*").alias("lines"), *[F.count_if(F.col("category") == n).alias(f"c{i}") for i, n in enumerate(names)])
    shares = F.array(*[F.col(f"c{i}") / F.col("lines") for i in range(len(names))])
    customers = pinned(counts.select("customer_id", shares.alias("shares")))
    profiles = customers.groupBy("shares").agg(F.count("*").cast("double").alias("weight")).withColumn("features", array_to_vector("shares")).persist()
    try:
        if profiles.isEmpty():
            return customers.select("customer_id", F.lit(None).cast("int").alias("segment"), F.lit(None).cast("string").alias("top_category"))
        best, least = None, math.inf
        for seed in seeds:
            model = KMeans(k=segments, seed=seed, maxIter=100, tol=1e-6, weightCol="weight").fit(profiles)
            if model.summary.trainingCost < least:
                best, least = model, model.summary.trainingCost
        placed = pinned(best.transform(profiles).select("shares", "weight", F.col("prediction").alias("cluster")))
    finally:
        profiles.unpersist()
    means = placed.groupBy("cluster").agg(F.sum("weight").alias("size"), *[F.sum(F.col("shares")[i] * F.col("weight")).alias(f"c{i}") for i in range(len(names))]).collect()
    everyone = sum(m.size for m in means)
    mean = [sum(m[f"c{i}"] for m in means) / everyone for i in range(len(names))]
    found = []
    for at, m in enumerate(sorted(means, key=lambda m: (-m.size, m.cluster)), 1):
        excess = [m[f"c{i}"] / m.size - mean[i] for i in range(len(names))]
        found.append((m.cluster, at, names[excess.index(max(excess))]))
    labels = fact.sparkSession.createDataFrame(found, "cluster int, segment int, top_category string")
    return customers.join(placed.join(F.broadcast(labels), "cluster"), "shares").select("customer_id", "segment", "top_category")
