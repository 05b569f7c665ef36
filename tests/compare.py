"""Frame comparison helpers for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            s = pd.to_datetime(df[c])
            df[c] = (s.dt.tz_convert(None) if s.dt.tz is not None else s).astype("datetime64[us]").astype(str)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: v.isoformat() if hasattr(v, "isoformat") else v)
    return df


def assert_same_rows(expected: pd.DataFrame, got: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns, same rows (in any order), doubles equal within tolerance, nulls matching."""
    expected, got = normalized(expected), normalized(got)
    assert sorted(expected.columns) == sorted(got.columns), (list(expected.columns), list(got.columns))
    cols = list(got.columns)
    expected = expected[cols]
    keys = [c for c in cols if expected[c].dtype.kind != "f" and got[c].dtype.kind != "f"]
    expected = expected.sort_values(keys).reset_index(drop=True)
    got = got.sort_values(keys).reset_index(drop=True)
    assert len(expected) == len(got), (len(expected), len(got))
    for c in cols:
        a, b = expected[c], got[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            a, b = a.astype(float), b.astype(float)
            ok = np.isclose(a, b, rtol=rtol, atol=atol) | (a.isna() & b.isna())
        else:
            ok = (a.isna() & b.isna()) | (a.astype(str) == b.astype(str))
        assert ok.all(), f"column {c}: {int((~ok).sum())} rows differ, e.g. {a[~ok].head(3).tolist()} vs {b[~ok].head(3).tolist()}"
