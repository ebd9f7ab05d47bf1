"""Pairwise-complete co-moments of many columns in one pass.

Each Arrow batch becomes a matrix.  For every column pair a task keeps, over the rows where
both values are present, the count, the two means and the centred second moments, and merges
the next batch into them exactly (Chan et al.).  A task emits one row per pair at its end, so
what is shuffled depends on the number of tasks and columns, not of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir

_SCHEMA = "i int, j int, n double, mx double, my double, m2x double, m2y double, cxy double, low double, high double"


def _moments(x: np.ndarray) -> dict[str, np.ndarray]:
    """Moments of every ordered column pair (i, j); ``low`` and ``high`` bound column i."""
    present = ~np.isnan(x)
    mask = present.astype("float64")
    count = np.maximum(mask.sum(axis=0), 1)
    shift = np.where(present, x, 0.0).sum(axis=0) / count
    centred = np.where(present, x - shift, 0.0)
    n = mask.T @ mask
    rows = np.maximum(n, 1)
    mean = (centred.T @ mask) / rows
    square = (centred * centred).T @ mask - n * mean * mean
    low, high = np.full(n.shape, np.inf), np.full(n.shape, -np.inf)
    for j in range(x.shape[1]):
        both = x[present[:, j]]
        if len(both):
            low[:, j], high[:, j] = np.fmin.reduce(both, initial=np.inf), np.fmax.reduce(both, initial=-np.inf)
    return {"n": n, "mx": mean + shift[:, None], "my": mean.T + shift[None, :], "m2x": square, "m2y": square.T,
            "cxy": centred.T @ centred - n * mean * mean.T, "low": low, "high": high}


def _merged(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    n = a["n"] + b["n"]
    rows = np.maximum(n, 1)
    share, weight = b["n"] / rows, a["n"] * b["n"] / rows
    dx, dy = b["mx"] - a["mx"], b["my"] - a["my"]
    return {"n": n, "mx": a["mx"] + dx * share, "my": a["my"] + dy * share,
            "m2x": a["m2x"] + b["m2x"] + dx * dx * weight, "m2y": a["m2y"] + b["m2y"] + dy * dy * weight,
            "cxy": a["cxy"] + b["cxy"] + dx * dy * weight,
            "low": np.minimum(a["low"], b["low"]), "high": np.maximum(a["high"], b["high"])}


def _task_moments(cols: list[str]):
    def run(batches):
        total = None
        for batch in batches:
            if len(batch):
                own = _moments(batch[cols].to_numpy(dtype="float64", na_value=np.nan))
                total = own if total is None else _merged(total, own)
        if total is not None:
            i, j = np.indices(total["n"].shape).astype("int32")
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), **{k: v.ravel() for k, v in total.items()}})

    return run


def pairwise_correlation(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation ``(x, y, correlation)`` of every ordered pair of ``cols``.

    Each pair uses the rows where both values are present; a pair with fewer than two
    such rows or zero variance in either column gives null.
    """
    cols = list(cols)
    spark = df.sparkSession
    names = [f"c{k}" for k in range(len(cols))]
    numeric = df.select([F.col(c).cast("double").alias(n) for c, n in zip(cols, names)])
    ensure_checkpoint_dir(spark)
    parts = numeric.mapInPandas(_task_moments(names), _SCHEMA).where(F.col("n") > 0).checkpoint(eager=True)
    # Exact merge of centred moments: pooled means first, then moments about them.
    pooled = parts.groupBy("i", "j").agg(
        F.sum("n").alias("pool_n"),
        (F.sum(F.col("n") * F.col("mx")) / F.sum("n")).alias("pool_mx"),
        (F.sum(F.col("n") * F.col("my")) / F.sum("n")).alias("pool_my"),
        (F.min("low") < F.max("high")).alias("varies"),
    )
    dx = F.col("mx") - F.col("pool_mx")
    dy = F.col("my") - F.col("pool_my")
    merged = parts.join(pooled, ["i", "j"]).groupBy("i", "j", "pool_n", "varies").agg(
        F.sum(F.col("m2x") + F.col("n") * dx * dx).alias("pool_m2x"),
        F.sum(F.col("m2y") + F.col("n") * dy * dy).alias("pool_m2y"),
        F.sum(F.col("cxy") + F.col("n") * dx * dy).alias("pool_cxy"),
    )
    n, m2x, m2y = F.col("pool_n"), F.col("pool_m2x"), F.col("pool_m2y")
    # The second column's range over the pair's rows is the first one's in the mirrored pair.
    mirrored = merged.select(F.col("i").alias("j"), F.col("j").alias("i"), F.col("varies").alias("other_varies"))
    merged = merged.join(mirrored, ["i", "j"])
    valid = (n >= 2) & F.col("varies") & F.col("other_varies") & (m2x > 0) & (m2y > 0)
    corr = F.col("pool_cxy") / F.sqrt(m2x) / F.sqrt(m2y)
    scored = merged.select(
        "i", "j", F.when(valid, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("correlation")
    )
    pairs = spark.createDataFrame([(i, j, x, y) for i, x in enumerate(cols) for j, y in enumerate(cols)], "i int, j int, x string, y string")
    return pairs.join(scored, ["i", "j"], "left").select("x", "y", "correlation")
