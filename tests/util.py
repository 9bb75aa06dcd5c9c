"""Helpers for comparing Spark results with plain-Python models."""

import math

import pandas as pd


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df, columns=None):
    """Sorted list of tuples of a Spark DataFrame (small results only)."""
    pdf = df.toPandas()
    columns = columns or list(pdf.columns)
    out = [tuple(norm(v) for v in r) for r in pdf[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def sort_rows(items):
    return sorted([tuple(norm(v) for v in r) for r in items],
                  key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def read_pandas(base, name):
    return pd.read_parquet(f"{base}/{name}.parquet")
