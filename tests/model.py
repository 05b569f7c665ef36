"""A small pandas / NumPy model of the index semantics, used as a brute-force check.

It processes one panel at a time in memory, which is only sensible for the
small test tables; the library computes the same thing as Spark jobs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

PROXIES = ["price_index", "volatility", "search_interest", "social_score",
           "dollar_volume", "active_addresses", "chain_usd"]


def series(files: pd.DataFrame, values: list[str]) -> pd.DataFrame:
    df = files[files["obs_date"].notna()].copy()
    df = df.sort_values(["panel", "obs_date", "file_name", "line_no"],
                        key=lambda s: s.map(lambda v: v.encode()) if s.name == "file_name" else s)
    df = df.drop_duplicates(["panel", "obs_date"], keep="first")
    df = df.rename(columns={"obs_date": "date"})
    return df[["panel", "date", *values]].reset_index(drop=True)


def zscores(x: np.ndarray) -> np.ndarray:
    mean = x.mean(axis=0)
    sd = x.std(axis=0)
    const = x.min(axis=0) == x.max(axis=0)
    z = (x - mean) / np.where(const, 1.0, sd)
    z[:, const] = 0.0
    return z


def first_axis(z: np.ndarray) -> tuple[float, np.ndarray, float]:
    cov = (z.T @ z) / len(z)
    vals, vecs = np.linalg.eigh(cov)
    v = vecs[:, -1]
    mags = np.abs(v)
    top = int(np.flatnonzero(mags >= mags.max() - 1e-9)[0])
    if v[top] < 0:
        v = -v
    return float(vals[-1]), v, float(np.trace(cov))


def panel(market, onchain, interest, social) -> pd.DataFrame:
    m = series(market, ["price_index", "dollar_volume"])
    o = series(onchain, ["active_addresses", "chain_usd"])
    i = series(interest, ["search_interest"])
    s = series(social, ["social_score"])
    out = []
    for key, g in m.groupby("panel"):
        df = g.merge(o, on=["panel", "date"], how="left").merge(i, on=["panel", "date"], how="left") \
              .merge(s, on=["panel", "date"], how="left").sort_values("date").reset_index(drop=True)
        df["volatility"] = df["price_index"].rolling(30, min_periods=30).std()
        df = df[df["volatility"].notna()].reset_index(drop=True)
        for c in PROXIES:
            mx = df[c].max()
            if pd.notna(mx) and mx != 0:
                df[c] = df[c] / mx * 100
        df["search_interest"] = df["search_interest"].ffill()
        df[PROXIES] = df[PROXIES].fillna(0.0)
        out.append(df[["panel", "date", *PROXIES]])
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame(columns=["panel", "date", *PROXIES])


def index(market, onchain, interest, social):
    """Returns (index rows, selection rows, loadings rows, explained variance rows)."""
    pan = panel(market, onchain, interest, social)
    idx, sel, load, ratio = [], [], [], []
    for key, df in pan.groupby("panel"):
        df = df.sort_values("date").reset_index(drop=True).copy()
        lags = [f"{p}_lag" for p in PROXIES]
        for p in PROXIES:
            df[f"{p}_lag"] = df[p].shift(7).fillna(0.0)
        x = df[PROXIES + lags].to_numpy(float)
        z = zscores(x)
        lam, v, total = first_axis(z)
        pc1 = z @ v
        chosen = []
        for j, p in enumerate(PROXIES):
            def corr(a):
                if a.min() == a.max() or pc1.min() == pc1.max():
                    return None
                return abs(np.corrcoef(a, pc1)[0, 1])
            cc, cl = corr(x[:, j]), corr(x[:, j + 7])
            use_lag = not (cc is not None and cl is not None and cc >= cl)
            sel.append((key, p, cc, cl, use_lag))
            chosen.append(lags[j] if use_lag else p)
        z2 = zscores(df[chosen].to_numpy(float))
        lam2, v2, total2 = first_axis(z2)
        score = z2 @ v2
        df["sentiment"] = score
        df["delta_sentiment"] = df["sentiment"].diff()
        idx.append(df[["panel", "date", *PROXIES, "sentiment", "delta_sentiment"]])
        load += [(key, f, float(w)) for f, w in zip(chosen, v2)]
        ratio.append((key, lam2 / total2 if total2 > 0 else None))
    return (pd.concat(idx, ignore_index=True),
            pd.DataFrame(sel, columns=["panel", "proxy", "corr_current", "corr_lag", "use_lag"]),
            pd.DataFrame(load, columns=["panel", "feature", "loading"]),
            pd.DataFrame(ratio, columns=["panel", "explained_variance_ratio"]))


MEASURES = ["price_index", "dollar_volume", "active_addresses", "chain_usd"]


def measures(market, onchain):
    """First component of the four standardized market and on-chain measures per panel."""
    m = series(market, ["price_index", "dollar_volume"])
    o = series(onchain, ["active_addresses", "chain_usd"])
    rows = m.merge(o, on=["panel", "date"]).dropna(subset=MEASURES)
    fits, scores, ratios = [], [], []
    for key, g in rows.groupby("panel"):
        x = g[MEASURES].to_numpy(float)
        z = zscores(x)
        lam, v, total = first_axis(z)
        scores += [(key, d, float(s)) for d, s in zip(g["date"], z @ v)]
        if total <= 0:
            continue
        fits += [(key, f, float(w)) for f, w in zip(MEASURES, v)]
        ratios.append((key, lam / total))
    return (pd.DataFrame(fits, columns=["panel", "feature", "loading"]),
            pd.DataFrame(scores, columns=["panel", "date", "score"]),
            pd.DataFrame(ratios, columns=["panel", "explained_variance_ratio"]))


def proxy_correlations(pan: pd.DataFrame) -> pd.DataFrame:
    out = []
    for key, g in pan.groupby("panel"):
        x = g[PROXIES].to_numpy(float)
        const = x.min(axis=0) == x.max(axis=0)
        c = np.corrcoef(x, rowvar=False) if len(x) > 1 else np.full((7, 7), np.nan)
        for a, fa in enumerate(PROXIES):
            for b, fb in enumerate(PROXIES):
                out.append((key, fa, fb, None if const[a] or const[b] else float(c[a, b])))
    return pd.DataFrame(out, columns=["panel", "feature_a", "feature_b", "corr"])
