"""Frame comparison helpers for tests: order-free, NULL-aware, float-tolerant."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year") \
                and not isinstance(s.dropna().iloc[0], pd.Timestamp):
            out[c] = pd.to_datetime(s)
        elif s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], (list, np.ndarray)):
            out[c] = s.map(lambda v: None if v is None else tuple(np.asarray(v, dtype=float).round(6)))
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                        rtol: float = 1e-7, atol: float = 1e-6) -> None:
    """Same columns (by name), same row count and, row by row after sorting, equal values."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(expected.columns)
    a = _normalise(actual[cols])
    e = _normalise(expected[cols])
    order = key or cols
    a = a.sort_values(order, kind="mergesort").reset_index(drop=True)
    e = e.sort_values(order, kind="mergesort").reset_index(drop=True)
    for c in cols:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            both_null = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=atol) | both_null
            bad = np.where(~close)[0]
            assert not len(bad), f"column {c}: {len(bad)} mismatches, first rows {a.iloc[bad[:3]].to_dict('records')} vs {e.iloc[bad[:3]][c].tolist()}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if not (p == q or (p is None and q is None))]
            assert not bad, f"column {c}: {len(bad)} mismatches, first {[(xs[i], ys[i]) for i in bad[:3]]}"
