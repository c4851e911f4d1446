"""Risk scores: reusable feature shapes and the twelve trip-risk features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions import clip, flag_score, lookup, round_half_even
from riskflow.schemas import ROAD_TYPE_RISK, TIME_OF_DAY_RISK, UNKNOWN_CATEGORY_RISK, WEATHER_RISK


@dataclass(frozen=True)
class Feature:
    """A named score built from one source column."""

    name: str
    source: str

    def expr(self) -> Column:
        raise NotImplementedError


@dataclass(frozen=True)
class Band(Feature):
    """Below `low` scores `low_score`, above `high` scores `high_score`, else `mid_score` (NULL too)."""

    low: float = 0
    high: float = 0
    low_score: int = 0
    high_score: int = 0
    mid_score: int = 0

    def expr(self) -> Column:
        x = F.col(self.source)
        return (
            F.when(x < self.low, F.lit(self.low_score))
            .when(x > self.high, F.lit(self.high_score))
            .otherwise(F.lit(self.mid_score))
            .cast("int")
        )


@dataclass(frozen=True)
class Inverse(Feature):
    """`top` minus the value (optionally clipped first), two decimals; NULL stays NULL."""

    top: float = 10
    clip_to: tuple[float, float] | None = None

    def expr(self) -> Column:
        x = F.col(self.source).cast("double")
        if self.clip_to:
            x = clip(x, *self.clip_to)
        return round_half_even(F.lit(float(self.top)) - x, 2)


@dataclass(frozen=True)
class Rescale(Feature):
    """value / span × 10, clipped to 0–10, two decimals; NULL stays NULL."""

    span: float = 10

    def expr(self) -> Column:
        x = F.col(self.source).cast("double") / float(self.span) * 10.0
        return round_half_even(clip(x, 0.0, 10.0), 2)


@dataclass(frozen=True)
class Flag(Feature):
    """Score of a boolean flag; a missing flag gets `null_score`."""

    true_score: int = 0
    false_score: int = 0
    null_score: int = 0

    def expr(self) -> Column:
        return flag_score(self.source, self.true_score, self.false_score, self.null_score).cast("int")


@dataclass(frozen=True)
class Category(Feature):
    """Score looked up by exact text; unknown or NULL values get `default`."""

    scores: Mapping[str, float] = field(default_factory=dict)
    default: float = UNKNOWN_CATEGORY_RISK

    def expr(self) -> Column:
        return lookup(self.source, {k: float(v) for k, v in self.scores.items()}, float(self.default))


@dataclass(frozen=True)
class PassThrough(Feature):
    """The value itself, as a double."""

    def expr(self) -> Column:
        return F.col(self.source).cast("double")


# The twelve trip-risk features, in their fixed order. Missing flags follow the
# historical convention of the pipeline: an unknown cargo flag scores as compliant
# and an unknown speed flag as a violation.
TRIP_RISK_FEATURES: tuple[Feature, ...] = (
    Band("risk_driver_age", "driver_age", low=25, high=55, low_score=8, high_score=6, mid_score=3),
    Inverse("risk_experience", "experience_years", top=10, clip_to=(0, 10)),
    PassThrough("risk_fatigue", "fatigue_score"),
    Rescale("risk_vehicle_age", "vehicle_age", span=20),
    Inverse("risk_maintenance", "maintenance_score", top=10),
    Flag("risk_cargo", "cargo_weight_compliance", true_score=0, false_score=8, null_score=0),
    Category("risk_weather", "weather_condition", scores=WEATHER_RISK),
    Category("risk_road_type", "road_type", scores=ROAD_TYPE_RISK),
    Inverse("risk_visibility", "visibility_score", top=10),
    Flag("risk_speed", "speed_violation", true_score=9, false_score=1, null_score=9),
    PassThrough("risk_route", "route_risk_rating"),
    Category("risk_time_of_day", "time_of_day", scores=TIME_OF_DAY_RISK),
)


def score(df: DataFrame, features: Sequence[Feature] = TRIP_RISK_FEATURES) -> DataFrame:
    """Add one column per feature, in one projection."""
    return df.withColumns({f.name: f.expr() for f in features})
