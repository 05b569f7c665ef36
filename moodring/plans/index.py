"""The two-stage sentiment index per panel.

Stage 1 standardizes the seven proxies and their seven-row lags and takes
the first principal component; for each proxy it keeps the current value
when its absolute correlation with that component is at least the lag's,
else the lag (an undefined correlation picks the lag).  Stage 2 standardizes
the seven chosen columns; the score on their first component is the index.

Both stages come from one aggregate.  With ``R`` the 14 x 14 correlation
matrix and ``(lam, v)`` its leading eigenpair, the correlation of column j
with the stage-1 score is ``sqrt(lam) * v[j]``, and the stage-2 matrix is the
chosen 7 x 7 submatrix of ``R`` because both stages use the same rows.  So
the plan is: panel -> lags -> one moments aggregate per panel -> one small
NumPy solve per panel -> join the model back -> native scoring -> one window
for the daily change.
"""

from __future__ import annotations

import sys
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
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
from moodring.operators.factor import feature_moments, full_matrix, leading_axis, pair_moments, with_model, z_score_sql
from moodring.operators.timeseries import add_lags, first_difference
from moodring.plans.series import PANEL_VALUES, PROXIES, build_panel, panel_from_series, source_series
from moodring.session import shared_root

LAG_ROWS = 7

# The per-key NumPy solve runs in Python workers.  Shipping this module's
# functions by value means executors need NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
LAG_SUFFIX = "_lag"

INDEX_COLUMNS = ["date", *PROXIES, "sentiment", "delta_sentiment"]


def lag_features(proxies: Sequence[str] = PROXIES) -> list[str]:
    """Stage-1 feature order: the proxies, then their lags."""
    return [*proxies, *[f"{p}{LAG_SUFFIX}" for p in proxies]]


def lagged_panel(panel: DataFrame, proxies: Sequence[str] = PROXIES, lag: int = LAG_ROWS,
                 keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    return add_lags(panel, proxies, lag, LAG_SUFFIX, keys)


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used for the lagged panel, which both the fit and the scoring read: the
    snapshot tables are then scanned and deduplicated once, and the panel
    (keys x days x 14 columns) is small next to them.  Writing a checkpoint
    computes its input a second time unless it is held meanwhile, so it is
    persisted for the duration of the write and released afterwards; the
    result reads only the checkpoint files.
    """
    shared_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint()
    finally:
        held.unpersist()


def _index_model_schema(keys: Sequence[str], key_types: dict) -> StructType:
    return StructType(
        [StructField(k, key_types[k]) for k in keys]
        + [
            StructField("n", LongType()),
            StructField("means", ArrayType(DoubleType())),
            StructField("sds", ArrayType(DoubleType())),
            StructField("constant", ArrayType(BooleanType())),
            StructField("corr_current", ArrayType(DoubleType())),
            StructField("corr_lag", ArrayType(DoubleType())),
            StructField("use_lag", ArrayType(BooleanType())),
            StructField("features", ArrayType(StringType())),
            StructField("loadings", ArrayType(DoubleType())),
            StructField("eigenvalue", DoubleType()),
            StructField("total_variance", DoubleType()),
        ]
    )


def _stage_correlations(mat: np.ndarray, constant: np.ndarray) -> list[float | None]:
    """|corr(column, stage-1 score)| for every column; None when undefined."""
    lam, vec, _ = leading_axis(mat)
    if lam <= 0:
        return [None] * len(vec)
    root = math.sqrt(lam)
    return [None if constant[j] else abs(root * float(vec[j])) for j in range(len(vec))]


def _fit_stages(mat: np.ndarray, constant: np.ndarray, k: int) -> tuple[list, list, list[bool], list[int], float, np.ndarray, float]:
    """Both stages from the correlations of ``k`` proxies and their lags.

    Returns the stage-1 correlations of the proxies and of their lags, which lags are used, the
    chosen columns, and their leading eigenvalue, axis and total variance.
    """
    corr = _stage_correlations(mat, constant)
    cur, lag = corr[:k], corr[k:]
    use_lag = [not (c is not None and g is not None and c >= g) for c, g in zip(cur, lag)]
    chosen = [j + k if use_lag[j] else j for j in range(k)]
    return cur, lag, use_lag, chosen, *leading_axis(mat[np.ix_(chosen, chosen)])


def index_model(lagged: DataFrame, proxies: Sequence[str] = PROXIES,
                keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per panel: the stage-1 timing choice and the stage-2 leading axis.

    In a panel without variation (for example a single row) every correlation is
    undefined, so all lags are chosen; any axis fits it and gives a score of 0.
    """
    feats = lag_features(proxies)
    k = len(proxies)
    moments = feature_moments(lagged, feats, keys)
    key_types = {f.name: f.dataType for f in moments.schema.fields}
    names = list(proxies)
    columns = [*keys, "n", "means", "sds", "constant", "corr_current", "corr_lag", "use_lag",
               "features", "loadings", "eigenvalue", "total_variance"]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                r = row._asdict()
                mat = full_matrix(r["upper"], 2 * k)
                constant = np.asarray(r["constant"], dtype=bool)
                cur, lag, use_lag, _, lam2, vec2, total2 = _fit_stages(mat, constant, k)
                out.append({
                    **{kk: r[kk] for kk in keys}, "n": r["n"], "means": list(r["means"]),
                    "sds": list(r["sds"]), "constant": constant.tolist(),
                    "corr_current": cur, "corr_lag": lag, "use_lag": use_lag,
                    "features": [f"{names[j]}{LAG_SUFFIX}" if use_lag[j] else names[j] for j in range(k)],
                    "loadings": vec2.tolist(), "eigenvalue": lam2, "total_variance": total2,
                })
            yield pd.DataFrame(out, columns=columns)

    return moments.mapInPandas(solve, _index_model_schema(keys, key_types))


def timing_selection(model: DataFrame, proxies: Sequence[str] = PROXIES,
                     keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One row per panel and proxy: both absolute correlations and whether the lag is used."""
    return model.select(
        *keys,
        F.inline(F.arrays_zip(
            F.array(*[F.lit(p) for p in proxies]).alias("proxy"),
            F.col("corr_current").alias("corr_current"),
            F.col("corr_lag").alias("corr_lag"),
            F.col("use_lag").alias("use_lag"),
        )),
    )


def score_index(lagged: DataFrame, model: DataFrame, proxies: Sequence[str] = PROXIES,
                keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Stage-2 score of every row and its change from the previous row."""
    k = len(proxies)
    feats = lag_features(proxies)
    m = model.select(*keys, "means", "sds", "constant", "use_lag", "loadings")
    joined = with_model(lagged, m, keys)
    terms = [
        f"(CASE WHEN element_at(use_lag, {j + 1}) THEN {z_score_sql(feats[j + k], j + k)} "
        f"ELSE {z_score_sql(p, j)} END) * element_at(loadings, {j + 1})"
        for j, p in enumerate(proxies)
    ]
    score = F.expr(" + ".join(terms))
    scored = joined.withColumn("sentiment", score)
    scored = first_difference(scored, "sentiment", "delta_sentiment", keys)
    return scored.select(*keys, *INDEX_COLUMNS)


def fit_and_score(lagged: DataFrame, proxies: Sequence[str] = PROXIES, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """:func:`score_index` and its fit in one pass, for very many series that are each as short as their days.

    A series is fitted and scored where its rows lie, so no model is joined back to them.
    """
    feats, k = lag_features(proxies), len(proxies)
    kept = [*keys, *INDEX_COLUMNS[:-2]]

    def score(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        x = np.column_stack([rows[c].to_numpy() for c in feats])
        constant = x.min(axis=0) == x.max(axis=0)
        z = np.where(constant, 0.0, (x - x.mean(axis=0)) / np.where(constant, 1.0, x.std(axis=0)))
        mat = z.T @ z / len(z)
        np.fill_diagonal(mat, ~constant)
        _, _, _, chosen, _, axis, _ = _fit_stages(mat, constant, k)
        sentiment = z[:, chosen] @ axis
        change = np.diff(sentiment, prepend=np.nan)
        return rows.select(kept).append_column("sentiment", pa.array(sentiment)).append_column("delta_sentiment", pa.array(change, from_pandas=True))

    schema = StructType([*lagged.select(*kept).schema.fields, StructField("sentiment", DoubleType()), StructField("delta_sentiment", DoubleType())])
    return lagged.groupBy(*keys).applyInArrow(score, schema)


def sentiment_index(market: DataFrame, onchain: DataFrame, interest: DataFrame, social: DataFrame,
                    keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Daily composite index per panel from the four snapshot sources."""
    lagged = materialized(lagged_panel(build_panel(market, onchain, interest, social, keys), keys=keys))
    return score_index(lagged, index_model(lagged, keys=keys), keys=keys)


def pooled_index(market: DataFrame, onchain: DataFrame, interest: DataFrame, social: DataFrame,
                 keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One index for all keys together: each measure is averaged over the keys per date, missing values left out."""
    tables = {"market": market, "onchain": onchain, "interest": interest, "social": social}
    pooled = [source_series(files, name, PANEL_VALUES[name], keys).groupBy("date").agg(*(F.avg(v).alias(v) for v in PANEL_VALUES[name]))
              for name, files in tables.items()]
    lagged = materialized(lagged_panel(panel_from_series(*pooled, keys=[]), keys=[]))
    return score_index(lagged, index_model(lagged, keys=[]), keys=[])


def index_outputs(market: DataFrame, onchain: DataFrame, interest: DataFrame, social: DataFrame,
                  keys: Sequence[str] = DEFAULT_KEYS) -> dict[str, DataFrame]:
    """The index with its diagnostics: selection, stage-2 loadings and explained variance."""
    return outputs_from_panel(build_panel(market, onchain, interest, social, keys), keys)


def outputs_from_panel(panel: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> dict[str, DataFrame]:
    """:func:`index_outputs` from an already built panel.

    The lagged panel feeds the fit and the scoring, and the model (one row per
    key) feeds all four outputs, so both are materialized once in the shared
    folder instead of being recomputed for each use.
    """
    lagged = materialized(lagged_panel(panel, keys=keys))
    model = materialized(index_model(lagged, keys=keys))
    return {
        "index": score_index(lagged, model, keys=keys),
        "selection": timing_selection(model, keys=keys),
        "loadings": model.select(*keys, F.inline(F.arrays_zip(
            F.col("features").alias("feature"), F.col("loadings").alias("loading")))),
        "explained_variance": model.select(
            *keys, F.try_divide("eigenvalue", "total_variance").alias("explained_variance_ratio")),
    }


def proxy_correlations(panel: DataFrame, proxies: Sequence[str] = PROXIES,
                       keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Pearson correlation of every ordered pair of proxies per panel; null when either is constant."""
    pairs = pair_moments(panel, proxies, keys, ordered=True)
    corr = F.when(F.col("const_a") | F.col("const_b"), F.lit(None).cast("double")).otherwise(F.col("corr"))
    return pairs.select(*keys, "feature_a", "feature_b", corr.alias("corr"))


def index_contributions(lagged: DataFrame, model: DataFrame, proxies: Sequence[str] = PROXIES,
                        keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Each chosen feature's share of the daily score: its z-score times its stage-2 loading.

    The contributions of a row add up to its ``sentiment``, which explains a
    move of the index in terms of the proxies behind it.
    """
    k = len(proxies)
    feats = lag_features(proxies)
    m = model.select(*keys, "means", "sds", "constant", "use_lag", "features", "loadings")
    joined = with_model(lagged, m, keys)
    zs = ", ".join(
        f"CASE WHEN element_at(use_lag, {j + 1}) THEN {z_score_sql(feats[j + k], j + k)} "
        f"ELSE {z_score_sql(p, j)} END"
        for j, p in enumerate(proxies)
    )
    return joined.select(
        *keys, "date",
        F.inline(F.arrays_zip(F.col("features").alias("feature"), F.expr(f"array({zs})").alias("z"),
                              F.col("loadings").alias("loading"))),
    ).withColumn("contribution", F.col("z") * F.col("loading"))
