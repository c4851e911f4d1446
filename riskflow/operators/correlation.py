"""Correlation of features with an outcome, computed in one pass of partial aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions import pearson_parts
from riskflow.functions.expressions import pearson_from_parts_sql


def feature_correlations(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    group_cols: Sequence[str] = (),
    signed: bool = False,
) -> DataFrame:
    """Pearson correlation of each feature with `label`, per group, in long form.

    One aggregate computes the guarded moments of every feature at once, so the
    input is scanned once and reduced map-side. Output columns: group columns,
    `risk_column`, `position` (1-based feature order), `pairs` and `correlation`
    (absolute unless `signed`; NULL when undefined).
    """
    aggs = []
    for i, feature in enumerate(features):
        aggs += pearson_parts(feature, label, f"p{i}")
    grouped = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    rows = ", ".join(
        f"named_struct('risk_column', '{feature}', 'position', {i + 1}, 'pairs', `p{i}_n`, "
        f"'correlation', {pearson_from_parts_sql(f'p{i}') if signed else 'abs(' + pearson_from_parts_sql(f'p{i}') + ')'})"
        for i, feature in enumerate(features)
    )
    return grouped.selectExpr(*[f"`{g}`" for g in group_cols], f"inline(array({rows}))")


def rank_by_strength(df: DataFrame, group_cols: Sequence[str] = (), value: str = "correlation") -> DataFrame:
    """Add `rank`: 1.. by `value` descending, NULLs last, ties by feature position; no shared ranks.

    The window runs over already aggregated rows (one per feature and group).
    """
    w = Window.orderBy(F.desc_nulls_last(value), F.asc("position"))
    if group_cols:
        w = w.partitionBy(*group_cols)
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def with_labels(df: DataFrame, labels: Mapping[str, str], column: str = "risk_column", name: str = "risk_label") -> DataFrame:
    """Display label of each feature from a fixed mapping."""
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return df.withColumn(name, F.try_element_at(mapping, F.col(column)))


def correlation_matrix(df: DataFrame, variables: Sequence[str], shifts: Mapping[str, float] | None = None) -> DataFrame:
    """Signed pairwise Pearson correlations of `variables`, every ordered pair (pairwise-complete rows).

    Rows are grouped by which variables are present (a bit pattern); per
    pattern one aggregate collects counts, sums, cross-products and extremes.
    The pattern table is tiny, and pair statistics are summed over the patterns
    in which both variables are present. Values are shifted by a constant near
    their centre before squaring, which keeps the moment sums well conditioned;
    a side that is constant (min = max) gives NULL, as does n < 2.
    """
    shifts = shifts or {}
    k = len(variables)
    vals = [f"(CAST(`{v}` AS DOUBLE) - {float(shifts.get(v, 0.0))}D)" for v in variables]
    pattern = " + ".join(f"IF(`{v}` IS NULL, 0, {1 << i})" for i, v in enumerate(variables))
    aggs = ["count(1) AS n"]
    aggs += [f"sum({x}) AS s{i}" for i, x in enumerate(vals)]
    aggs += [f"min({x}) AS lo{i}" for i, x in enumerate(vals)] + [f"max({x}) AS hi{i}" for i, x in enumerate(vals)]
    aggs += [f"sum({vals[i]} * {vals[j]}) AS q{i}_{j}" for i in range(k) for j in range(i, k)]
    per_pattern = df.selectExpr(f"{pattern} AS pattern", *[f"`{v}`" for v in variables]).groupBy("pattern").agg(
        *[F.expr(a) for a in aggs]
    )
    pairs = ", ".join(
        f"named_struct('a', {i}, 'b', {j}, 'both', (pattern & {(1 << i) | (1 << j)}) = {(1 << i) | (1 << j)}, "
        f"'n', n, 'sx', s{i}, 'sy', s{j}, 'sxx', q{i}_{i}, 'syy', q{j}_{j}, 'sxy', q{i}_{j}, "
        f"'xmin', lo{i}, 'xmax', hi{i}, 'ymin', lo{j}, 'ymax', hi{j})"
        for i in range(k)
        for j in range(i, k)
    )
    exploded = per_pattern.selectExpr(f"inline(array({pairs}))").where("both")
    stats = exploded.groupBy("a", "b").agg(
        *[F.expr(e) for e in (
            "sum(n) AS n", "sum(sx) AS sx", "sum(sy) AS sy", "sum(sxx) AS sxx", "sum(syy) AS syy", "sum(sxy) AS sxy",
            "min(xmin) AS xmin", "max(xmax) AS xmax", "min(ymin) AS ymin", "max(ymax) AS ymax",
        )]
    )
    r = (
        "CASE WHEN n >= 2 AND xmin < xmax AND ymin < ymax THEN greatest(-1.0D, least(1.0D, "
        "try_divide(sxy - sx * sy / n, sqrt((sxx - sx * sx / n) * (syy - sy * sy / n))))) END"
    )
    upper = stats.selectExpr("a", "b", "n AS pairs", f"IF(a = b, IF(({r}) IS NULL, NULL, 1.0D), {r}) AS correlation")
    lower = upper.where("a != b").selectExpr("b AS a", "a AS b", "pairs", "correlation")
    full = upper.unionByName(lower)
    # every ordered pair appears even when no row holds both variables
    grid = df.sparkSession.range(k * k).selectExpr(f"CAST(id DIV {k} AS INT) AS a", f"CAST(id % {k} AS INT) AS b")
    names = "array(" + ", ".join(f"'{v}'" for v in variables) + ")"
    return grid.join(full, ["a", "b"], "left").selectExpr(
        f"{names}[a] AS var_a", f"{names}[b] AS var_b", "CAST(coalesce(pairs, 0) AS BIGINT) AS pairs", "correlation"
    )
