"""Many small least-squares fits at once.

Training rows are reduced in Spark to per-group moments (means and sums of
centred products); each group's p × p system is then solved in a vectorised
``mapInPandas`` over the one-row-per-group moment table, and coefficients are
joined back to score the test rows.  Nothing but p² numbers per group leaves
the aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from civicframe.operators.keys import null_safe_join


def moments(train: DataFrame, keys: Sequence[str], features: Sequence[str], label: str) -> DataFrame:
    """n, the means, and the sums of centred products: of feature pairs (upper triangle) and with the label.

    Centring first keeps the precision of large, nearly constant features,
    which a difference of plain sums would lose.
    """
    columns = [*features, label]
    means = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_train"),
                                     F.array(*[F.avg(F.col(c).cast("double")) for c in columns]).alias("_means"))
    centred = null_safe_join(train.select(*keys, *columns), means, keys)
    centred = centred.select(*keys, "n_train", "_means", *[
        (F.col(c).cast("double") - F.col("_means")[i]).alias(f"_c{i}") for i, c in enumerate(columns)])
    p = len(features)
    pairs = [F.sum(F.col(f"_c{i}") * F.col(f"_c{j}")) for i in range(p) for j in range(i, p)]
    return centred.groupBy(*keys).agg(
        F.first("n_train").alias("n_train"), F.first("_means").alias("_means"), F.array(*pairs).alias("_sxx"),
        F.array(*[F.sum(F.col(f"_c{i}") * F.col(f"_c{p}")) for i in range(p)]).alias("_sxy"))


def running_moments(blocks: DataFrame, keys: Sequence[str], block: str) -> DataFrame:
    """Moments of each block together with all blocks before it, from the blocks' own moments.

    ``blocks`` is what ``moments`` returns for ``keys`` and the whole-number column
    ``block``.  Expanding training windows thus count every row once, however many
    windows it belongs to.
    """
    parts = ["n_train", "_means", "_sxx", "_sxy"]
    listed = blocks.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(block, *parts))).alias("_blocks"))
    schema = blocks.select(*keys, block, *parts).schema

    def merge(batches):
        for pdf in batches:
            rows = []
            for key, found in zip(pdf[list(keys)].itertuples(index=False), pdf["_blocks"]):
                n, mean, products = 0, None, None
                for part in found:
                    own, size = np.asarray(part["_means"]), part["n_train"]
                    p = len(own) - 1
                    upper = np.triu_indices(p)
                    sums = np.zeros((p + 1, p + 1))
                    sums[upper], sums[:p, p] = part["_sxx"], part["_sxy"]
                    if n:
                        gap = own - mean
                        sums += products + np.outer(gap, gap) * n * size / (n + size)
                        own = mean + gap * size / (n + size)
                    n, mean, products = n + size, own, sums
                    rows.append((*key, part[block], n, mean.tolist(), sums[upper].tolist(), sums[:p, p].tolist()))
            yield pd.DataFrame(rows, columns=schema.fieldNames())

    return listed.mapInPandas(merge, schema)


def solve_linear(mom: DataFrame, keys: Sequence[str], n_features: int, ridge: float | None) -> DataFrame:
    """Coefficients and intercept per group from its moments.

    Without ``ridge``: the minimum-norm least-squares solution on centred data
    (collinear features share weight instead of failing).  With ``ridge``:
    the unique minimiser of squared error + ridge × |w|², intercept free.
    """
    key_fields = [f for f in mom.schema.fields if f.name in keys]
    schema = StructType(key_fields + [StructField("n_train", LongType()),
                                      StructField("intercept", DoubleType()),
                                      StructField("coef", ArrayType(DoubleType()))])
    p = n_features
    key_names = list(keys)
    alpha = ridge

    def solve(batches):
        for pdf in batches:
            intercepts, coefs = [], []
            for means, sxx, cy in zip(pdf["_means"], pdf["_sxx"], pdf["_sxy"]):
                mx, my = means[:p], means[p]
                c = np.zeros((p, p))
                c[np.triu_indices(p)] = sxx
                c = np.triu(c) + np.triu(c, 1).T
                if alpha is None:
                    # Directions below this share of the largest are rounding errors of the sums.
                    w = np.linalg.pinv(c, rcond=10 * p * np.finfo(float).eps, hermitian=True) @ cy
                else:
                    w = np.linalg.solve(c + alpha * np.eye(p), cy)
                intercepts.append(float(my - w @ mx))
                coefs.append(w.tolist())
            yield pd.DataFrame({**{k: pdf[k] for k in key_names}, "n_train": pdf["n_train"],
                                 "intercept": intercepts, "coef": coefs})

    return mom.mapInPandas(solve, schema)


def predict_linear(rows: DataFrame, fits: DataFrame, keys: Sequence[str], features: Sequence[str],
                   out: str = "prediction") -> DataFrame:
    """Join each row to its group's fit and evaluate intercept + coef · features."""
    joined = rows.join(fits, list(keys))
    pred = F.col("intercept")
    for i, c in enumerate(features):
        pred = pred + F.col("coef")[i] * F.col(c).cast("double")
    return joined.withColumn(out, pred)
