"""Per-key principal component analysis of standardized columns.

The fit never collects rows.  One grouped aggregate produces, per key, the
means, population deviations and pairwise population covariances of the
columns; from those the correlation matrix of the z-scores follows exactly.
Only that small matrix (k x k per key) goes to Python, where NumPy finds the
leading eigenpair.  Scores are then a native dot product after joining the
per-key model back, which AQE broadcasts while the model is small.

Conventions: z-scores use the population deviation and a constant column
(min equal to max) standardizes to 0, so its row and column of the matrix are
0.  The leading axis has unit length and is signed so its largest-magnitude
entry is positive, ties going to the earlier column.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from moodring import DEFAULT_KEYS

SIGN_TIE_TOLERANCE = 1e-9

# The per-key NumPy solve runs in Python workers.  Shipping this module's
# functions by value means executors need NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pair_moments(df: DataFrame, features: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS,
                 ordered: bool = False) -> DataFrame:
    """Long moments: one row per key and feature pair ``(i, j)``, ``i <= j`` unless ``ordered``.

    Each input row is expanded into its feature pairs inside the scan stage and
    combined map-side, so the shuffle carries at most ``k * k`` rows per key and
    task whatever the number of rows.  Columns: ``i, j, feature_a, feature_b,
    n, cov`` (population covariance), ``mean_a, sd_a, const_a, sd_b, const_b``
    and ``corr`` (0 when either column is constant; 1 on the diagonal).
    """
    k = len(features)
    pairs = [(i, j) for i in range(k) for j in range(k) if ordered or i <= j]
    # One SQL expression for all pairs: built as text, it costs one call into
    # the JVM instead of thousands of column-building calls.
    quoted = [f"CAST(`{c.replace('`', '``')}` AS DOUBLE)" for c in features]
    packed = F.expr("inline(array(" + ", ".join(
        f"named_struct('i', {i}, 'j', {j}, 'a', {quoted[i]}, 'b', {quoted[j]})" for i, j in pairs) + "))")
    names = F.array(*[F.lit(f) for f in features])
    moments = (
        df.select(*keys, packed)
        .groupBy(*keys, "i", "j")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.covar_pop("a", "b").alias("cov"),
            F.avg("a").alias("mean_a"),
            F.stddev_pop("a").alias("sd_a"),
            F.coalesce(F.min("a") == F.max("a"), F.lit(True)).alias("const_a"),
            F.stddev_pop("b").alias("sd_b"),
            F.coalesce(F.min("b") == F.max("b"), F.lit(True)).alias("const_b"),
        )
    )
    either_constant = F.col("const_a") | F.col("const_b")
    corr = (
        F.when(either_constant, F.lit(0.0))
        .when(F.col("i") == F.col("j"), F.lit(1.0))
        .otherwise(F.coalesce(F.try_divide(F.col("cov"), F.col("sd_a") * F.col("sd_b")), F.lit(0.0)))
    )
    return moments.select(
        *keys, "i", "j",
        F.element_at(names, F.col("i") + 1).alias("feature_a"),
        F.element_at(names, F.col("j") + 1).alias("feature_b"),
        "n", "cov", "mean_a", "sd_a", "const_a", "sd_b", "const_b", corr.alias("corr"),
    )


def feature_moments(df: DataFrame, features: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One row per key: ``n``, per-column ``means``/``sds``/``constant`` and the ``upper`` correlation triangle.

    ``upper`` lists the z-scores' correlations for ``i <= j`` in row-major
    order.  The correlation of two z-scored columns is ``covar_pop / (sd_a *
    sd_b)``; covariances come from Spark's numerically stable co-moment
    aggregate rather than raw sums of squares.  A key's entries number
    ``k (k + 1) / 2`` however many rows it has.
    """
    entries = F.array_sort(F.collect_list(F.struct("i", "j", "corr", "mean_a", "sd_a", "const_a", "n")))
    diag = F.filter("e", lambda x: x["i"] == x["j"])
    return (
        pair_moments(df, features, keys)
        .groupBy(*keys)
        .agg(entries.alias("e"))
        .where(F.size("e") > 0)
        .select(
            *keys,
            F.element_at("e", 1)["n"].alias("n"),
            F.transform(diag, lambda x: x["mean_a"]).alias("means"),
            F.transform(diag, lambda x: x["sd_a"]).alias("sds"),
            F.transform(diag, lambda x: x["const_a"]).alias("constant"),
            F.transform("e", lambda x: x["corr"]).alias("upper"),
        )
    )


def full_matrix(upper: Sequence[float], k: int) -> np.ndarray:
    """Symmetric ``k x k`` matrix from its row-major upper triangle."""
    mat = np.zeros((k, k))
    mat[np.triu_indices(k)] = np.asarray(upper, dtype=float)
    return mat + np.triu(mat, 1).T


def leading_axis(matrix: np.ndarray) -> tuple[float, np.ndarray, float]:
    """Largest eigenvalue, its signed unit eigenvector and the trace of a symmetric matrix."""
    values, vectors = np.linalg.eigh(matrix)
    lam = float(values[-1])
    vec = vectors[:, -1].copy()
    mags = np.abs(vec)
    top = int(np.flatnonzero(mags >= mags.max() - SIGN_TIE_TOLERANCE)[0])
    if vec[top] < 0:
        vec = -vec
    return lam, vec + 0.0, float(np.trace(matrix))


def _model_schema(keys: Sequence[str], key_types: dict) -> StructType:
    return StructType(
        [StructField(k, key_types[k]) for k in keys]
        + [
            StructField("n", LongType()),
            StructField("means", ArrayType(DoubleType())),
            StructField("sds", ArrayType(DoubleType())),
            StructField("constant", ArrayType(BooleanType())),
            StructField("features", ArrayType(StringType())),
            StructField("loadings", ArrayType(DoubleType())),
            StructField("eigenvalue", DoubleType()),
            StructField("total_variance", DoubleType()),
        ]
    )


def fit_first_component(moments: DataFrame, features: Sequence[str],
                        keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per key, the leading principal axis of the standardized ``features``.

    Keys with fewer than two rows or only constant columns get no model.
    """
    k = len(features)
    names = list(features)
    key_types = {f.name: f.dataType for f in moments.schema.fields}

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                r = row._asdict()
                if r["n"] < 2:
                    continue
                mat = full_matrix(r["upper"], k)
                if np.trace(mat) <= 0:
                    continue
                lam, vec, total = leading_axis(mat)
                out.append({**{kk: r[kk] for kk in keys}, "n": r["n"], "means": list(r["means"]),
                            "sds": list(r["sds"]), "constant": list(r["constant"]), "features": names,
                            "loadings": vec.tolist(), "eigenvalue": lam, "total_variance": total})
            yield pd.DataFrame(out, columns=[*keys, "n", "means", "sds", "constant", "features",
                                             "loadings", "eigenvalue", "total_variance"])

    return moments.mapInPandas(solve, _model_schema(keys, key_types))


def z_score(c: str, i: int, model_prefix: str = "") -> Column:
    """z-score of column ``c`` from the ``i``-th entries of a joined model's moments; 0 when constant."""
    return F.expr(z_score_sql(c, i, model_prefix))


def z_score_sql(c: str, i: int, model_prefix: str = "") -> str:
    """SQL text of :func:`z_score`, for building long sums in one expression."""
    col = f"`{c.replace('`', '``')}`"
    m, s_, k = (f"{model_prefix}{n}" for n in ("means", "sds", "constant"))
    n = i + 1
    return (f"(CASE WHEN element_at({k}, {n}) THEN 0.0D "
            f"ELSE try_divide({col} - element_at({m}, {n}), element_at({s_}, {n})) END)")


def with_model(df: DataFrame, model: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, how: str = "inner") -> DataFrame:
    """Rows of ``df`` with their key's figures.

    Without keys the figures are at most one row, which goes to all rows.
    """
    return df.join(model, list(keys), how) if keys else df.join(F.broadcast(model), F.lit(True), how)


def standardize(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS,
                suffix: str = "_z") -> DataFrame:
    """Replace nothing; add ``<col><suffix>`` z-scores using per-key population moments."""
    stats = df.groupBy(*keys).agg(
        F.array(*[F.avg(c) for c in cols]).alias("means"),
        F.array(*[F.stddev_pop(c) for c in cols]).alias("sds"),
        F.array(*[F.coalesce(F.min(c) == F.max(c), F.lit(True)) for c in cols]).alias("constant"),
    )
    joined = with_model(df, stats, keys)
    return joined.withColumns({f"{c}{suffix}": z_score(c, i) for i, c in enumerate(cols)}).drop(
        "means", "sds", "constant")


def component_scores(df: DataFrame, model: DataFrame, features: Sequence[str],
                     keys: Sequence[str] = DEFAULT_KEYS, out: str = "score") -> DataFrame:
    """Dot product of each row's z-scores with its key's leading axis; 0 for keys without variation."""
    joined = with_model(df, model.select(*keys, "means", "sds", "constant", "loadings"), keys, "left")
    score = F.expr(" + ".join(f"{z_score_sql(c, i)} * element_at(loadings, {i + 1})"
                              for i, c in enumerate(features)))
    score = F.when(F.col("loadings").isNull(), F.lit(0.0)).otherwise(score)
    return joined.withColumn(out, score).drop("means", "sds", "constant", "loadings")


def abs_correlation(df: DataFrame, cols: Sequence[str], target: str,
                    keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per key and column, ``|corr(column, target)|``; null when either side is constant."""
    aggs = []
    for c in cols:
        constant = (F.min(c) == F.max(c)) | (F.min(target) == F.max(target))
        value = F.try_divide(F.covar_pop(c, target), F.stddev_pop(c) * F.stddev_pop(target))
        aggs.append(F.struct(F.lit(c).alias("feature"),
                             F.when(constant, F.lit(None).cast("double")).otherwise(F.abs(value)).alias("abs_corr")))
    return df.groupBy(*keys).agg(F.array(*aggs).alias("c")).select(*keys, F.inline("c"))


def component_loadings(model: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One row per key and feature with its loading on the leading axis."""
    return model.select(*keys, F.inline(F.arrays_zip(F.col("features").alias("feature"),
                                                     F.col("loadings").alias("loading"))))


def explained_variance(model: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Share of the total variance on the leading axis, per key."""
    return model.select(*keys, F.try_divide("eigenvalue", "total_variance").alias("explained_variance_ratio"))
