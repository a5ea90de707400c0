"""Compare a Spark result with rows from another engine, as unordered multisets.

Doubles compare with a relative tolerance, timestamps as naive datetimes,
arrays and structs element by element.
"""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{round(v, 6):.6f}")
        if isinstance(v, int):
            return (1, f"{v:020d}")
        return (2, repr(v))

    return tuple(k(v) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def same_rows(spark_rows, other_rows) -> tuple[bool, str]:
    """(equal, first difference) of two row collections in the same column order."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in other_rows), key=_sort_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y):
            return False, f"{x} != {y}"
    return True, ""


def duck_views(con, data_dir: str, names) -> None:
    """Register each Parquet table of ``data_dir`` as a DuckDB view."""
    for name in names:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")


TABLES = ["news", "behaviors", "headline_batch", "usage_log", "candidate_responses", "title_vectors", "headline_variants", "variant_assignments"]
