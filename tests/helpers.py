import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x) if isinstance(x, float) else repr(x)) for x in row)


def values_close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rounded_key(row):
    out = []
    for x in row:
        if isinstance(x, float) and not math.isnan(x):
            out.append((False, "f", round(x, 4) if abs(x) < 1e9 else float(f"{x:.9g}")))
        else:
            out.append((x is None, type(x).__name__, repr(x)))
    return tuple(out)


def assert_same_rows(left, right, rel=1e-9):
    """Order-insensitive comparison of two row lists, doubles within ``rel``."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=rounded_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=rounded_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} rows"
    for x, y in zip(a, b):
        assert values_close(x, y, rel), f"{x} != {y}"
