"""Column builders shared by the operators (all native Spark expressions)."""

from riskflow.functions.expressions import (
    clip,
    days_after_date,
    flag_score,
    lookup,
    pearson_parts,
    pearson_from_parts,
    round_half_even,
    strict_date,
)

__all__ = [
    "clip",
    "days_after_date",
    "flag_score",
    "lookup",
    "pearson_parts",
    "pearson_from_parts",
    "round_half_even",
    "strict_date",
]
