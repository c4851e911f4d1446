"""Scalar column builders.

All helpers return `Column` expressions made of built-in functions, so they stay
inside whole-stage codegen and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400 * 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi], leaving NULL as NULL.

    `least(greatest(x, lo), hi)` would turn NULL into a bound, so a `when` chain is used.
    """
    x = _col(c)
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round to `digits` decimals, ties to even, on the scaled value (as NumPy does)."""
    scale = float(10**digits)
    return F.rint(_col(c).cast("double") * scale) / scale


def lookup(c: str | Column, mapping: Mapping[str, float], default: float | None = None) -> Column:
    """Map exact text values to numbers; anything else (NULL included) gets `default`."""
    x = _col(c)
    expr = None
    for key, value in mapping.items():
        expr = (F.when(x == key, F.lit(value)) if expr is None else expr.when(x == key, F.lit(value)))
    default_col = F.lit(default)
    return default_col if expr is None else expr.otherwise(default_col)


def flag_score(c: str | Column, true_score: int, false_score: int, null_score: int) -> Column:
    """Score a boolean flag, with an explicit score for a missing flag."""
    x = _col(c)
    return F.when(x.isNull(), F.lit(null_score)).when(x, F.lit(true_score)).otherwise(F.lit(false_score))


DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(c: str | Column) -> Column:
    """Parse text that is exactly YYYY-MM-DD and a real calendar date; anything else is NULL."""
    x = _col(c)
    return F.try_to_date(F.when(x.rlike(DATE_TEXT_PATTERN), x), "yyyy-MM-dd")


def days_after_date(ts: str | Column, d: str | Column) -> Column:
    """Fractional days from midnight UTC of date `d` to timestamp `ts` (session time zone free)."""
    micros = F.unix_micros(_col(ts)) - F.unix_date(_col(d)).cast("bigint") * MICROS_PER_DAY
    return micros.cast("double") / float(MICROS_PER_DAY)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def pearson_parts(x: str, y: str, prefix: str) -> list[Column]:
    """Aggregates from which a guarded Pearson correlation of columns x and y is computed.

    Only rows where both values are present count. The min/max pairs detect a
    constant side exactly; without them, merged partial sums leave rounding noise
    instead of an undefined correlation. Written as SQL text so a wide aggregate
    costs one call per expression to build.
    """
    xd, yd = f"CAST({_q(x)} AS DOUBLE)", f"CAST({_q(y)} AS DOUBLE)"
    both = f"({xd} IS NOT NULL AND {yd} IS NOT NULL)"
    xb, yb = f"CASE WHEN {both} THEN {xd} END", f"CASE WHEN {both} THEN {yd} END"
    parts = {
        "n": f"count({xb})",
        "sxy": f"regr_sxy({yd}, {xd})",
        "sxx": f"regr_sxx({yd}, {xd})",
        "syy": f"regr_syy({yd}, {xd})",
        "xmin": f"min({xb})",
        "xmax": f"max({xb})",
        "ymin": f"min({yb})",
        "ymax": f"max({yb})",
    }
    return [F.expr(f"{text} AS {_q(prefix + '_' + name)}") for name, text in parts.items()]


def pearson_from_parts_sql(prefix: str) -> str:
    """SQL text of the signed Pearson correlation from `pearson_parts`; NULL when undefined."""
    p = {k: _q(f"{prefix}_{k}") for k in ("n", "sxy", "sxx", "syy", "xmin", "xmax", "ymin", "ymax")}
    return (
        f"CASE WHEN {p['n']} >= 2 AND {p['xmin']} < {p['xmax']} AND {p['ymin']} < {p['ymax']} "
        f"THEN greatest(-1.0D, least(1.0D, try_divide({p['sxy']}, sqrt({p['sxx']} * {p['syy']})))) END"
    )


def pearson_from_parts(prefix: str) -> Column:
    """Signed Pearson correlation from `pearson_parts`; NULL when a side is constant or n < 2."""
    return F.expr(pearson_from_parts_sql(prefix))
