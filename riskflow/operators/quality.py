"""Data-quality rules evaluated as fused aggregates (one scan per table per rule family)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_SCHEMA = "check string, status string, detail string"


def _check_row(check: Column, passed: Column, detail: Column) -> Column:
    return F.struct(
        check.alias("check"),
        F.when(passed, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        F.when(passed, F.lit("")).otherwise(detail).alias("detail"),
    )


def _fmt_count(c: Column) -> Column:
    return F.format_number(c.cast("double"), 0)


def _missing_column_check(name: str, what: str) -> DataFrame:
    """A FAIL row for a rule whose column is absent, so one bad rule cannot sink a fused aggregate."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(name, "FAIL", f"column not found: {what}")], CHECK_SCHEMA)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_checks(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One PASS row `<t>: no nulls` for a clean table, else one FAIL row per column with NULLs."""
    cols = list(columns or df.columns)
    counts = df.agg(*[F.expr(f"count_if({_q(c)} IS NULL) AS n{i}") for i, c in enumerate(cols)])
    per_col = counts.selectExpr(
        "inline(array(" + ", ".join(f"named_struct('column', {_lit(c)}, 'nulls', n{i})" for i, c in enumerate(cols)) + "))"
    )
    failed = per_col.where("nulls > 0").selectExpr(
        f"concat({_lit(table + '.')}, column, ': null values') AS check",
        "'FAIL' AS status",
        "concat(CAST(nulls AS STRING), ' nulls found') AS detail",
    )
    total = " + ".join(f"n{i}" for i in range(len(cols))) or "0"
    clean = counts.where(f"{total} = 0").selectExpr(
        f"{_lit(table + ': no nulls')} AS check", "'PASS' AS status", "'' AS detail"
    )
    return clean.unionByName(failed)


def table_checks(df: DataFrame, table: str, rules: Sequence[tuple[str, float, float]]) -> DataFrame:
    """Null checks and range checks of one table from a single aggregate (one scan of the table).

    Same rows and wording as `null_checks` followed by `range_checks`; the
    aggregate is shared by both row sets, so Spark computes it once.
    """
    cols = list(df.columns)
    present = [(c, lo, hi) for c, lo, hi in rules if c in df.columns]
    aggs = ["count(1) AS total"] + [f"count_if({_q(c)} IS NULL) AS n{i}" for i, c in enumerate(cols)]
    aggs += [f"count_if({_q(c)} < {lo} OR {_q(c)} > {hi}) AS r{i}" for i, (c, lo, hi) in enumerate(present)]
    agg = df.agg(*[F.expr(a) for a in aggs])
    null_rows = ", ".join(
        f"named_struct('check', {_lit(table + '.' + c + ': null values')}, 'status', 'FAIL',"
        f" 'detail', concat(CAST(n{i} AS STRING), ' nulls found'), 'keep', n{i} > 0)"
        for i, c in enumerate(cols)
    )
    total_nulls = " + ".join(f"n{i}" for i in range(len(cols))) or "0"
    clean = f"named_struct('check', {_lit(table + ': no nulls')}, 'status', 'PASS', 'detail', '', 'keep', ({total_nulls}) = 0)"
    range_rows = []
    for i, (c, lo, hi) in enumerate(present):
        name = _lit(f"{table}.{c}: range [{_bound_text(lo)}, {_bound_text(hi)}]")
        detail = f"concat(format_number(CAST(r{i} AS DOUBLE), 0), ' rows (', format_number(r{i} * 100.0D / total, 1), '%)')"
        range_rows.append(
            f"named_struct('check', {name}, 'status', IF(r{i} = 0, 'PASS', 'FAIL'), 'detail', IF(r{i} = 0, '', {detail}), 'keep', true)"
        )
    rows = agg.selectExpr("inline(array(" + ", ".join([clean, null_rows] + range_rows) + "))").where("keep").drop("keep")
    missing = [_missing_column_check(f"{table}.{c}: range check", c) for c, _, _ in rules if c not in df.columns]
    for m in missing:
        rows = rows.unionByName(m)
    return rows


def duplicate_check(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows minus distinct non-NULL keys; every NULL key counts as a duplicate."""
    if key not in df.columns:
        return _missing_column_check(f"{table}: duplicate {key}s", key)
    agg = df.agg((F.count(F.lit(1)) - F.count_distinct(F.col(key))).alias("dupes"))
    return agg.select(
        F.inline(
            F.array(
                _check_row(
                    F.lit(f"{table}: duplicate {key}s"),
                    F.col("dupes") == 0,
                    F.concat(F.col("dupes").cast("string"), F.lit(" duplicates")),
                )
            )
        )
    )


def _bound_text(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else str(v)


def range_checks(df: DataFrame, table: str, rules: Sequence[tuple[str, float, float]]) -> DataFrame:
    """Out-of-range counts (NULL passes) for all rules of one table, in a single aggregate."""
    present = [(c, lo, hi) for c, lo, hi in rules if c in df.columns]
    parts = [_missing_column_check(f"{table}.{c}: range check", c) for c, _, _ in rules if c not in df.columns]
    if present:
        aggs = ["count(1) AS total"] + [
            f"count_if({_q(c)} < {lo} OR {_q(c)} > {hi}) AS r{i}" for i, (c, lo, hi) in enumerate(present)
        ]
        agg = df.agg(*[F.expr(a) for a in aggs])
        rows = []
        for i, (c, lo, hi) in enumerate(present):
            name = _lit(f"{table}.{c}: range [{_bound_text(lo)}, {_bound_text(hi)}]")
            detail = f"concat(format_number(CAST(r{i} AS DOUBLE), 0), ' rows (', format_number(r{i} * 100.0D / total, 1), '%)')"
            rows.append(
                f"named_struct('check', {name}, 'status', IF(r{i} = 0, 'PASS', 'FAIL'), 'detail', IF(r{i} = 0, '', {detail}))"
            )
        parts.insert(0, agg.selectExpr("inline(array(" + ", ".join(rows) + "))"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_count_check(child: DataFrame, child_table: str, col: str, parent: DataFrame, parent_table: str, parent_col: str) -> DataFrame:
    """Child rows whose key is NULL or absent from the parent."""
    if col not in child.columns or parent_col not in parent.columns:
        return _missing_column_check(f"{child_table} → {parent_table}", f"{col} / {parent_col}")
    orphans = orphan_keys(child, col, parent, parent_col).agg(F.coalesce(F.sum("child_rows"), F.lit(0)).alias("n"))
    return orphans.select(
        F.inline(
            F.array(
                _check_row(
                    F.lit(f"{child_table}.{col} → {parent_table}"),
                    F.col("n") == 0,
                    F.concat(_fmt_count(F.col("n")), F.lit(" orphan rows")),
                )
            )
        )
    )


def orphan_keys(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct child key values (NULL as one value) with no parent row, with their row counts.

    The child is reduced to one row per key before the anti-join, so a fact
    table is shuffled as partial counts rather than whole rows.
    """
    counts = child.groupBy(F.col(col).alias("key_value")).agg(F.count(F.lit(1)).alias("child_rows"))
    keys = parent.select(F.col(parent_col).alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
    return counts.join(keys, counts["key_value"] == keys["key_value"], "left_anti")


def summarize_checks(report: DataFrame) -> DataFrame:
    """Total, passed and failed checks, and whether it is safe to proceed (no failures)."""
    return report.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") == "FAIL").alias("failed"),
    ).withColumn("safe_to_proceed", F.col("failed") == 0)


def null_profile_of(df: DataFrame, table: str) -> DataFrame:
    """NULL count, row count and NULL share of every column (empty strings are not NULL)."""
    cols = df.columns
    agg = df.agg(F.expr("count(1) AS rows"), *[F.expr(f"count_if({_q(c)} IS NULL) AS n{i}") for i, c in enumerate(cols)])
    rows = ", ".join(
        f"named_struct('table_name', {_lit(table)}, 'column_name', {_lit(c)}, 'nulls', n{i}, 'rows', rows)"
        for i, c in enumerate(cols)
    )
    return agg.selectExpr(f"inline(array({rows}))").selectExpr("*", "try_divide(nulls * 100.0D, CAST(rows AS DOUBLE)) AS null_pct")


def head_null_counts(df: DataFrame, table: str, n: int = 1000) -> DataFrame:
    """NULL counts over a deterministic sample: the first `n` rows ordered by every column.

    The order-by-limit plans as a bounded top-k per task and a merge of at most
    n rows per task, so the sample never grows with the table.
    """
    cols = df.columns
    head = df.orderBy(*[F.asc_nulls_first(c) for c in cols]).limit(n)
    agg = head.agg(F.expr("count(1) AS sampled"), *[F.expr(f"count_if({_q(c)} IS NULL) AS n{i}") for i, c in enumerate(cols)])
    rows = ", ".join(
        f"named_struct('table_name', {_lit(table)}, 'column_name', {_lit(c)}, 'sampled', sampled, 'nulls', n{i})"
        for i, c in enumerate(cols)
    )
    return agg.selectExpr(f"inline(array({rows}))")


def duplicate_key_groups(df: DataFrame, table: str, key: str) -> DataFrame:
    """Non-NULL key values found in more than one row: copies and distinct full rows among them.

    Keys are counted first (partial aggregation, one small row per key and
    task); only rows of repeated keys are then shuffled whole, so the full
    table never moves with all its columns.
    """
    keyed = df.where(F.col(key).isNotNull())
    repeated = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    rows = keyed.join(repeated.select(key), key, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        rows.groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
        .select(F.lit(table).alias("table_name"), F.col("key_value").cast("bigint"), "copies", "distinct_rows")
    )


def range_violation_rows(df: DataFrame, table: str, key: str, rules: Sequence[tuple[str, float, float]]) -> DataFrame:
    """One row per table row and broken rule: the row key, the value and the bounds."""
    checks = [
        F.when(
            (F.col(c) < lo) | (F.col(c) > hi),
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("double").alias("value"),
                F.lit(float(lo)).alias("lo"),
                F.lit(float(hi)).alias("hi"),
            ),
        )
        for c, lo, hi in rules
    ]
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(F.col(key).cast("bigint").alias("row_key"), F.inline(broken)).select(F.lit(table).alias("table_name"), "column_name", "row_key", "value", "lo", "hi")
