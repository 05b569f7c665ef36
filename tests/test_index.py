"""The two-stage index against a brute-force pandas / NumPy model, plus its properties."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodring.jobs import index as jobs
from moodring.jobs import series as series_jobs
from moodring.plans.index import index_outputs
from moodring.sources.tables import read_table
from tests import model
from tests.compare import assert_same_rows

SOURCES = ("market", "onchain", "interest", "social")


def landed(root):
    return {s: pd.read_parquet(root / f"{s}_files.parquet") for s in SOURCES}


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def case(request, data_dir):
    root = data_dir / request.param
    t = landed(root)
    return root, model.index(t["market"], t["onchain"], t["interest"], t["social"])


def test_index_matches_model(spark, case):
    root, (idx, _, _, _) = case
    assert_same_rows(idx, jobs.sentiment_index(spark, str(root)).toPandas(), rtol=1e-7, atol=1e-8)


def test_selection_matches_model(spark, case):
    root, (_, sel, _, _) = case
    assert_same_rows(sel, jobs.timing_selection(spark, str(root)).toPandas(), rtol=1e-7, atol=1e-9)


def test_loadings_and_variance_match_model(spark, case):
    root, (_, _, load, ratio) = case
    assert_same_rows(load, jobs.index_loadings(spark, str(root)).toPandas(), rtol=1e-7, atol=1e-9)
    assert_same_rows(ratio, jobs.index_explained_variance(spark, str(root)).toPandas(), rtol=1e-7, atol=1e-9)


def test_panel_matches_model(spark, case):
    root, _ = case
    t = landed(root)
    expected = model.panel(t["market"], t["onchain"], t["interest"], t["social"])
    assert_same_rows(expected, series_jobs.proxy_panel(spark, str(root)).toPandas(), rtol=1e-9, atol=1e-9)


def test_properties(spark, data_dir):
    root = str(data_dir / "sf0.01")
    idx = jobs.sentiment_index(spark, root).toPandas()
    loads = jobs.index_loadings(spark, root).toPandas()
    for _, g in loads.groupby("panel"):
        assert abs(float(np.sum(g["loading"] ** 2)) - 1.0) < 1e-9
    for _, g in idx.groupby("panel"):
        assert abs(g["sentiment"].mean()) < 1e-9


def test_keyed_run_equals_separate_runs(spark, data_dir):
    root = str(data_dir / "sf0.01")
    tables = {s: read_table(spark, root, f"{s}_files") for s in SOURCES}
    together = jobs.sentiment_index(spark, root).toPandas()
    for panel in together["panel"].unique():
        alone = index_outputs(*[tables[s].where(F.col("panel") == panel) for s in SOURCES])["index"].toPandas()
        assert_same_rows(together[together["panel"] == panel], alone, rtol=1e-9, atol=1e-9)


def test_positive_rescaling_leaves_the_score_unchanged(spark, data_dir):
    root = str(data_dir / "sf0.01")
    tables = {s: read_table(spark, root, f"{s}_files") for s in SOURCES}
    base = index_outputs(*[tables[s] for s in SOURCES])["index"].toPandas()
    tables["onchain"] = tables["onchain"].withColumn("chain_usd", F.col("chain_usd") * 1000.0)
    scaled = index_outputs(*[tables[s] for s in SOURCES])["index"].toPandas()
    assert_same_rows(base[["panel", "date", "sentiment"]], scaled[["panel", "date", "sentiment"]], rtol=1e-7, atol=1e-9)


def test_short_panel_yields_no_rows_and_others_proceed(spark, data_dir):
    root = str(data_dir / "sf0.01")
    tables = {s: read_table(spark, root, f"{s}_files") for s in SOURCES}
    # A made-up panel with only ten market days, too short for the 30-row warm-up.
    short = (tables["market"].where(F.col("panel") == "all-market").orderBy("obs_date").limit(10)
             .withColumn("panel", F.lit("tiny-panel")))
    tables["market"] = tables["market"].unionByName(short)
    out = index_outputs(*[tables[s] for s in SOURCES])["index"].toPandas()
    assert "tiny-panel" not in set(out["panel"])
    assert len(set(out["panel"])) == 3


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_measure_model_matches_numpy(spark, data_dir, scale):
    root = data_dir / scale
    t = landed(root)
    fits, scores, ratios = model.measures(t["market"], t["onchain"])
    assert_same_rows(fits, jobs.first_component_fit(spark, str(root)).toPandas(), rtol=1e-7, atol=1e-9)
    assert_same_rows(scores, jobs.component_scores(spark, str(root)).toPandas(), rtol=1e-7, atol=1e-8)
    assert_same_rows(ratios, jobs.component_variance(spark, str(root)).toPandas(), rtol=1e-7, atol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_proxy_correlations_match_numpy(spark, data_dir, scale):
    root = data_dir / scale
    t = landed(root)
    expected = model.proxy_correlations(model.panel(t["market"], t["onchain"], t["interest"], t["social"]))
    got = jobs.proxy_correlation_matrix(spark, str(root)).toPandas()
    assert_same_rows(expected, got, rtol=1e-7, atol=1e-9)


def test_contributions_add_up_to_the_index(spark, data_dir):
    root = str(data_dir / "sf0.01")
    parts = jobs.index_contributions(spark, root).toPandas()
    assert set(parts.groupby("panel")["feature"].nunique()) == {7}
    total = parts.groupby(["panel", "date"], as_index=False)["contribution"].sum().rename(
        columns={"contribution": "sentiment"})
    index = jobs.sentiment_index(spark, root).toPandas()[["panel", "date", "sentiment"]]
    assert_same_rows(index, total, rtol=1e-9, atol=1e-9)
