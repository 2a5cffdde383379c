"""Vectors that point in nearly the same direction, counted and grouped.

Dense groups are gathered first.  Vectors are sorted by hashes of their
direction, and each task merges neighbours into balls so small that all members
of a ball are linked; balls are merged again until they stop getting fewer.  A
group of millions of near copies thus becomes a few balls, and its links are
counted without visiting its pairs.

Balls (most hold one vector) then meet in hash tables.  Each has a binary code,
the signs of its randomly rotated coordinates, and a correction factor, the
cosine between code and vector.  Dividing by it makes the inner product of a
code with another vector an unbiased estimate of the true one, with a known
error.  Only pairs that the error bound cannot rule out are computed exactly.  Where
the distance of two balls leaves open which members are linked, their members
are compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.hot_keys import join_counted
from tillroll.llm.storage import stored

#: Vectors that are merged into balls at once.
CHUNK = 1024
#: Hash tables; a linked pair must meet in one of them.
TABLES = 8
#: Balls that a hash bucket holds on average, and balls of a bucket compared at once.
BUCKET, BLOCK = 200, 2048
#: Standard errors of an estimate that must rule a pair out.
SURE = 3.5
#: Rows up to which one side of a join is sent to all tasks.
FEW = 100_000
#: Least number of bits in a code.
BITS = 64
_ROUNDING = 1e-6


@lru_cache(maxsize=256)
def _rotation(size: int, number: int) -> np.ndarray:
    """A repeatable random rotation of vectors of ``size``, padded to the length of a code."""
    bits = max(size, BITS)
    spin, upper = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((bits, bits)))
    return (spin * np.sign(np.diag(upper)))[:size].astype(np.float32)


def _nearest_axis(x: np.ndarray, number: int, axes: int) -> np.ndarray:
    """Which of the first ``axes`` rotated axes, in which direction, each vector is closest to."""
    turned = x @ _rotation(x.shape[1], number)[:, :axes]
    axis = np.abs(turned).argmax(1)
    return 2 * axis + (turned[np.arange(len(x)), axis] < 0)


def _bucket_keys(x: np.ndarray, buckets: int) -> np.ndarray:
    """One bucket per hash table for each vector."""
    size = x.shape[1]
    keys = []
    for table in range(TABLES):
        key, left, number = np.full(len(x), table * 100_003 + size, dtype=np.int64), buckets, 0
        while left > 1:
            axes = min(max(size, BITS), -(-left // 2))
            key = key * 1_000_003 + _nearest_axis(x, 1 + table + TABLES * number, axes)
            left, number = -(-left // (2 * axes)), number + 1
        keys.append(key)
    return np.stack(keys, 1)


def _units(vectors: list[np.ndarray]) -> np.ndarray:
    x = np.stack(vectors).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _places(vectors: pd.Series) -> pd.Series:
    """A number that is close for close vectors; null for those that have no direction."""
    out = pd.Series(pd.NA, index=vectors.index, dtype="Int64")
    fine = vectors[[v is not None and len(v) > 0 and bool(np.isfinite(v).all()) and bool(np.any(v)) for v in vectors]]
    for _, some in fine.groupby(fine.map(len)):
        x = _units(list(some)).astype(np.float32)
        place = np.zeros(len(x), dtype=np.int64)
        for number in range(4):
            place = place << 15 | _nearest_axis(x, 1 + number, x.shape[1]) & 0x7FFF
        out[some.index] = place
    return out


def _balls(x: np.ndarray, weight: np.ndarray, radius: np.ndarray, angle: float, kind: type) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Members, centre and radius of balls of two or more vectors in which no two are further apart than ``angle``."""
    close = x.astype(np.float32) @ x.T.astype(np.float32) >= math.cos(0.75 * angle)
    free = np.ones(len(x), dtype=bool)
    degree = close.sum(1)
    for leader in np.argsort(-degree, kind="stable")[: int((degree > 1).sum())]:
        members = np.flatnonzero(close[leader] & free)
        if not free[leader] or len(members) < 2:
            continue
        centre = (weight[members, None] * x[members]).sum(0)
        centre = (centre / np.linalg.norm(centre)).astype(kind)
        exact = centre.astype(np.float64) / np.linalg.norm(centre.astype(np.float64))
        reach = np.arccos(np.clip(x[members] @ exact, -1, 1)) + radius[members] + _ROUNDING
        inside = reach <= angle / 2
        if inside.sum() > 1:
            free[members[inside]] = False
            yield members[inside], centre, float(reach[inside].max())


def _codes(x: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Rotated vectors in bytes, whose signs are the code, and the cosine between each vector and its code."""
    turned = x.astype(np.float32) @ _rotation(x.shape[1], 0)
    small = np.rint(turned * (127 / np.abs(turned).max(1, keepdims=True))).astype(np.int8)
    factor = np.where(small >= 0, turned, -turned).sum(1) / math.sqrt(turned.shape[1])
    return [row.tobytes() for row in small], factor.astype(np.float64)


def _gather(rows: DataFrame, angle: float, buckets: int) -> DataFrame:
    """Merge ``rows(id, name, vector, n, radius, place)`` into balls.

    Every row gets the id of its ball.  The row that gives a ball its id also has
    the ball's size, radius, smallest name, centre (unless the row is alone),
    buckets and code.  A null ``id`` is replaced by a new one.
    """
    kind = rows.schema["vector"].dataType.simpleString()
    double = kind == "array<double>"
    schema = f"id long, name long, vector {kind}, ball long, n long, radius double, least long, centre {kind}, keys array<long>, code binary, factor double"

    def merge(rows: pd.DataFrame, start: int) -> pd.DataFrame:
        x = _units(list(rows["vector"]))
        out = pd.DataFrame({"id": rows["id"].astype("Int64").fillna(pd.Series(range(start, start + len(rows)), index=rows.index))})
        scale = 2.0 ** -np.frexp([float(np.abs(v).max()) for v in rows["vector"]])[1]
        ids = out["id"].to_numpy(np.int64)
        weight, radius, ball = rows["n"].to_numpy(np.int64), rows["radius"].to_numpy(np.float64), ids.copy()
        n, far, centres = weight.copy(), radius.copy(), [None] * len(rows)
        names = pd.Series([None if v is None else int(v) for v in rows["name"]], dtype="Int64")
        least = names.copy()
        heads, middle = np.ones(len(rows), dtype=bool), x.copy()
        for members, centre, reach in _balls(x, weight, radius, angle, np.float64 if double else np.float32):
            head = members[0]
            heads[members[1:]] = False
            ball[members], n[head], far[head], centres[head] = ids[head], weight[members].sum(), reach, centre
            least.iloc[head], middle[head] = names.iloc[members].min(), centre
        code, factor = _codes(middle)
        keys = list(_bucket_keys(middle.astype(np.float32), buckets))
        out = out.assign(
            name=names, vector=[v * s for v, s in zip(rows["vector"], scale, strict=True)], ball=ball,
            n=n, radius=far, least=least, centre=centres, keys=keys, code=code, factor=factor)
        own = ["n", "radius", "least", "centre", "keys", "code", "factor"]
        out[own] = out[own].astype(object).where(pd.Series(heads, index=out.index), None)
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = TaskContext.get().partitionId() << 33
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            while len(held) > CHUNK:
                yield from cut(held[:CHUNK], start)
                start, held = start + CHUNK, held[CHUNK:].reset_index(drop=True)
        if held is not None and len(held):
            yield from cut(held, start)

    def cut(rows: pd.DataFrame, start: int) -> Iterator[pd.DataFrame]:
        for _, same in rows.groupby(rows["vector"].map(len)):
            yield merge(same.reset_index(drop=True), start)
            start += len(same)

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.size("vector"), F.col("place"), F.xxhash64("name", "id")]
    ranged = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).drop("place")
    # Names as text, since pandas turns whole numbers beside a null into floating-point ones.
    return stored(ranged.withColumn("name", F.col("name").cast("string")).mapInPandas(run, schema))


def _near_pairs(balls: DataFrame, angle: float) -> DataFrame:
    """Distinct pairs ``(a, b)`` of balls that share a bucket and may hold a linked pair.

    Buckets above ``BLOCK`` balls are cut into parts, and every two parts meet in
    a group of their own.
    """
    keyed = balls.select(F.explode("keys").alias("key"), "ball", "radius", "code", "factor")
    size = balls.select(F.explode("keys").alias("key")).groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    keyed = keyed.join(F.broadcast(size.where("parts > 1")), "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    keyed = keyed.withColumn("part", F.pmod(F.xxhash64("ball"), F.col("parts")))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: F.struct(
        F.least(p, F.col("part")).alias("low"), F.greatest(p, F.col("part")).alias("high")))
    keyed = keyed.withColumn("meet", F.explode(meets)).select(
        F.xxhash64("key", "meet").alias("key"), (F.col("part") == F.col("meet.high")).alias("late"),
        (F.col("meet.low") < F.col("meet.high")).alias("apart"), "ball", "radius", "code", "factor")

    def compare(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(b"".join(group["code"]), dtype=np.int8).reshape(len(group), -1).astype(np.float32)
        bits = codes.shape[1]
        radius, factor, ball = (group[c].to_numpy() for c in ("radius", "factor", "ball"))
        signs = np.where(codes >= 0, np.float32(1), np.float32(-1))
        units = codes / np.linalg.norm(codes, axis=1, keepdims=True)
        error = SURE * np.sqrt(np.maximum(0, 1 - factor**2) / (bits - 1)) / factor
        apart, late = bool(group["apart"].iloc[0]), group["late"].to_numpy()
        first, second = [], []
        for at in range(0, len(group), 512):
            guess = units[at : at + 512] @ signs.T / (math.sqrt(bits) * factor)
            widest = float(radius[at : at + 512].max() + radius.max())
            i, j = np.nonzero(guess >= math.cos(min(math.pi, angle + widest)) - error.max() - 0.01)
            i += at
            limit = np.cos(np.minimum(math.pi, angle + radius[i] + radius[j]))
            wanted = (~late[i] & late[j]) if apart else ball[i] < ball[j]
            wanted &= guess[i - at, j] >= limit - error[j] * np.sqrt(1 - limit**2) - 0.01
            first.append(ball[i[wanted]])
            second.append(ball[j[wanted]])
        return np.concatenate(first), np.concatenate(second)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            edges = np.flatnonzero(np.diff(held["key"].to_numpy())) + 1
            if len(edges):
                yield pairs(held[: edges[-1]], edges[:-1])
                held = held[edges[-1] :]
        if held is not None:
            yield pairs(held, [])

    def pairs(rows: pd.DataFrame, edges: np.ndarray | list) -> pd.DataFrame:
        cuts = [0, *edges, len(rows)]
        found = [compare(rows[a:b]) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
        a, b = (np.concatenate([f[i] for f in found] or [[]]).astype(np.int64) for i in (0, 1))
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(run, "a long, b long").distinct()


def _cosine(a: str, b: str) -> Column:
    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, v: s + v)

    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def _with_both(pairs: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """``pairs(a, b)`` with the columns of ``side`` for each end, as ``a_...`` and ``b_...``."""
    few = pairs.count() <= FEW
    for end in ("a", "b"):
        named = side.select(*[F.col(c).alias(end if c == key else f"{end}_{c}") for c in side.columns])
        pairs = named.join(F.broadcast(pairs) if few else pairs, end)
    return pairs


def _label(rows: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``side``, which has one row per key and in ``n`` how many rows have it."""
    if side.limit(FEW + 1).count() <= FEW:
        return rows.join(F.broadcast(side.drop("n")), key, "left")
    return join_counted(rows, side, [key], "left")


def near_copies(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, n_links, component_id, kept)`` per row of ``vectors``.

    Two rows are linked if the cosine of their vectors, in double precision, is
    at least ``threshold``; repeated rows are rows of their own.
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks the
    row or rows that have it.  Vectors that are null, empty or zero or have a null or
    non-finite component are linked with nothing, and so are vectors of different
    lengths.  Rows without an id take part but name a group only if it has no id.

    Every reported link is exact.  A linked pair is missed if it shares no bucket,
    which is rarest for the closest pairs.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    angle = math.acos(threshold)
    buckets = max(1, vectors.count() // BUCKET)

    @F.pandas_udf("long")
    def place(values: pd.Series) -> pd.Series:
        return _places(values)

    rows = vectors.select(F.col(id_col).cast("long").alias("name"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("place", place("vector"))
    lone = rows.where("place is null").select("name", F.lit(0).cast("long").alias("n_links"), F.col("name").alias("component"))
    fresh = {"id": F.lit(None).cast("long"), "n": F.lit(1).cast("long"), "radius": F.lit(0.0)}
    points = _gather(rows.where("place is not null").withColumns(fresh), angle, buckets)

    def heads(gathered: DataFrame) -> DataFrame:
        return gathered.where("id = ball").select("ball", "n", "radius", "least", F.coalesce("centre", "vector").alias("vector"), "keys", "code", "factor")

    balls = heads(points)
    crowd, single = balls.where("n > 1"), balls.where("n = 1")
    members = points.select("id", "name", "ball", "vector")
    before, now = math.inf, crowd.count()
    while 1 < now < 0.9 * before:
        again = crowd.select(F.col("ball").alias("id"), F.col("least").alias("name"), "vector", "n", "radius").withColumn("place", place("vector"))
        merged = _gather(again, angle, buckets)
        moved = merged.where("id != ball").select(F.col("id").alias("ball"), F.col("ball").alias("into")).join(crowd.select("ball", "n"), "ball")
        members = _label(members, moved, "ball").withColumn("ball", F.coalesce("into", "ball")).drop("into")
        crowd = heads(merged)
        before, now = now, crowd.count()
    balls = single.unionByName(crowd)

    pairs = stored(_near_pairs(balls, angle))
    met = _with_both(pairs, balls.select("ball", "n", "radius", "vector"), "ball").withColumn("cosine", _cosine("a_vector", "b_vector"))
    apart, reach = F.acos(F.least(F.col("cosine"), F.lit(1.0))), F.col("a_radius") + F.col("b_radius")
    state = F.when(reach == 0, F.when(F.col("cosine") >= threshold, "all").otherwise("none"))
    state = state.when(apart + reach <= angle - _ROUNDING, "all").when(apart - reach > angle + _ROUNDING, "none").otherwise("some")
    met = stored(met.select("a", "b", "a_n", "b_n", state.alias("state")).where("state != 'none'"))
    open_ = met.where("state = 'some'").select("a", "b")
    ends = open_.select(F.explode(F.array("a", "b")).alias("ball")).distinct()
    some = members.join(ends, "ball", "left_semi").select("ball", "id", "vector")
    one = _with_both(open_, some, "ball").where(_cosine("a_vector", "b_vector") >= threshold)
    one = stored(one.select("a", "b", "a_id", "b_id"))

    links = met.where("state = 'all'").select("a", "b", "a_n", "b_n")
    both = links.select(F.col("a").alias("ball"), F.col("b_n").alias("more")).unionByName(links.select(F.col("b").alias("ball"), F.col("a_n").alias("more")))
    roots = connected_components(links.select("a", "b").unionByName(one.select("a", "b")))
    joined = balls.select("ball", "n", "least").join(roots.withColumnRenamed("node", "ball"), "ball", "left").where("root is not null or n > 1")
    joined = stored(joined.withColumn("root", F.coalesce("root", "ball")).join(both.groupBy("ball").agg(F.sum("more").alias("more")), "ball", "left"))
    named = joined.groupBy("root").agg(F.min("least").alias("component"))
    label = stored(joined.join(named, "root").select("ball", "n", "component", (F.col("n") - 1 + F.coalesce("more", F.lit(0))).alias("more")))
    own = one.select(F.explode(F.array("a_id", "b_id")).alias("id")).groupBy("id").agg(F.count("*").alias("extra")).withColumn("n", F.lit(1))
    found = _label(_label(members.select("id", "name", "ball"), label, "ball"), own, "id")
    found = found.select(
        "name", (F.coalesce("more", F.lit(0)) + F.coalesce("extra", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("more").isNull(), F.col("name")).otherwise(F.col("component")).alias("component"))
    return found.unionByName(lone).select(
        F.col("name").alias(id_col), "n_links", F.col("component").alias("component_id"), F.col("name").eqNullSafe(F.col("component")).alias("kept"))
