"""The fleet-safety preset: table layouts, quality rules and risk-score tables.

Every operator in the package is generic (it takes column names and rules as
arguments); this module holds the values that describe the fleet data itself.
"""

from __future__ import annotations

# Typed columns of each source table, in table order. The arrival-time columns
# (received_at, reported_at) come from the delivery platform, not from the CSV files.
TABLE_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "trips": (
        ("trip_id", "bigint"),
        ("driver_id", "bigint"),
        ("vehicle_id", "bigint"),
        ("trip_date", "string"),
        ("time_of_day", "string"),
        ("distance_km", "double"),
        ("duration_min", "bigint"),
        ("route_risk_rating", "double"),
        ("speed_violation", "boolean"),
        ("received_at", "timestamp"),
    ),
    "drivers": (
        ("driver_id", "bigint"),
        ("driver_age", "bigint"),
        ("experience_years", "bigint"),
        ("fatigue_score", "double"),
        ("license_class", "string"),
        ("region", "string"),
    ),
    "vehicles": (
        ("vehicle_id", "bigint"),
        ("vehicle_age", "bigint"),
        ("maintenance_score", "double"),
        ("cargo_weight_compliance", "boolean"),
        ("vehicle_type", "string"),
        ("mileage", "bigint"),
    ),
    "environment": (
        ("trip_id", "bigint"),
        ("weather_condition", "string"),
        ("road_type", "string"),
        ("visibility_score", "double"),
        ("road_condition", "string"),
        ("received_at", "timestamp"),
    ),
    "incidents": (
        ("incident_id", "bigint"),
        ("trip_id", "bigint"),
        ("incident_type", "string"),
        ("severity", "string"),
        ("injury_reported", "boolean"),
        ("damage_cost_usd", "double"),
        ("reported_at", "timestamp"),
    ),
}

SOURCES: tuple[str, ...] = ("trips", "drivers", "vehicles", "environment", "incidents")

# Columns stamped by the platform on arrival; delivered CSV files do not carry them.
ARRIVAL_COLUMNS = ("received_at", "reported_at")


def table_columns(source: str) -> list[str]:
    return [name for name, _ in TABLE_COLUMNS[source]]


def csv_columns(source: str) -> list[tuple[str, str]]:
    """The (name, type) pairs a delivered CSV file of `source` is expected to carry."""
    return [(n, t) for n, t in TABLE_COLUMNS[source] if n not in ARRIVAL_COLUMNS]


# Primary key of each table that has one (environment is keyed by trip only loosely).
PRIMARY_KEYS: dict[str, str] = {
    "trips": "trip_id",
    "drivers": "driver_id",
    "vehicles": "vehicle_id",
    "incidents": "incident_id",
}

# Foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("trips", "driver_id", "drivers", "driver_id"),
    ("trips", "vehicle_id", "vehicles", "vehicle_id"),
    ("environment", "trip_id", "trips", "trip_id"),
    ("incidents", "trip_id", "trips", "trip_id"),
)

# Inclusive valid ranges, per table and column: (table, column, lo, hi).
RANGE_RULES: tuple[tuple[str, str, float, float], ...] = (
    ("drivers", "driver_age", 16, 80),
    ("drivers", "experience_years", 0, 60),
    ("drivers", "fatigue_score", 0, 10),
    ("vehicles", "vehicle_age", 0, 30),
    ("vehicles", "maintenance_score", 0, 10),
    ("vehicles", "mileage", 0, 500_000),
    ("trips", "distance_km", 0, 2000),
    ("trips", "duration_min", 1, 1440),
    ("trips", "route_risk_rating", 0, 10),
    ("environment", "visibility_score", 0, 10),
    ("incidents", "damage_cost_usd", 0, 200_000),
)

# Columns each side table contributes to the enriched trip rows, in output order.
TRIP_COLUMNS = [c for c in table_columns("trips") if c != "received_at"]
DRIVER_COLUMNS = ["driver_age", "experience_years", "fatigue_score", "license_class", "region"]
VEHICLE_COLUMNS = ["vehicle_age", "maintenance_score", "cargo_weight_compliance", "vehicle_type", "mileage"]
ENVIRONMENT_COLUMNS = ["weather_condition", "road_type", "visibility_score", "road_condition"]
INCIDENT_COLUMNS = ["incident_type", "severity", "injury_reported", "damage_cost_usd"]
JOINED_COLUMNS = TRIP_COLUMNS + DRIVER_COLUMNS + VEHICLE_COLUMNS + ENVIRONMENT_COLUMNS + INCIDENT_COLUMNS

# Risk scores of the categorical factors; a value outside the table scores 5.
WEATHER_RISK = {"Clear": 1, "Windy": 3, "Rainy": 6, "Foggy": 7, "Snowy": 8, "Stormy": 10}
ROAD_TYPE_RISK = {"Highway": 4, "Urban": 5, "Rural": 6, "Coastal": 7, "Mountain": 9}
TIME_OF_DAY_RISK = {"Morning": 3, "Afternoon": 2, "Evening": 6, "Night": 9}
UNKNOWN_CATEGORY_RISK = 5

# Display order of the time-of-day labels.
TIME_OF_DAY_ORDER = ["Morning", "Afternoon", "Evening", "Night"]

# The listed values of every category column: (table, column, values).
CATEGORIES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("trips", "time_of_day", tuple(TIME_OF_DAY_ORDER)),
    ("drivers", "license_class", ("A", "B", "C", "CE", "D")),
    ("drivers", "region", ("North", "South", "East", "West", "Central")),
    ("environment", "weather_condition", tuple(WEATHER_RISK)),
    ("environment", "road_type", tuple(ROAD_TYPE_RISK)),
    ("incidents", "incident_type", ("Collision", "Rollover", "Breakdown", "Near Miss", "Cargo Spill")),
    ("incidents", "severity", ("Low", "Medium", "High")),
)

# The twelve risk columns in their fixed order, with their display labels.
RISK_LABELS: dict[str, str] = {
    "risk_driver_age": "Driver Age",
    "risk_experience": "Driver Experience",
    "risk_fatigue": "Fatigue Score",
    "risk_vehicle_age": "Vehicle Age",
    "risk_maintenance": "Maintenance",
    "risk_cargo": "Cargo Compliance",
    "risk_weather": "Weather Condition",
    "risk_road_type": "Road Type",
    "risk_visibility": "Visibility",
    "risk_speed": "Speed Violation",
    "risk_route": "Route Risk Rating",
    "risk_time_of_day": "Time of Day",
}
RISK_COLUMNS = list(RISK_LABELS)
LABEL_COLUMN = "had_incident"

ANALYTICAL_COLUMNS = JOINED_COLUMNS + [LABEL_COLUMN] + RISK_COLUMNS + ["year", "month"]

_SOURCE_TYPES = {name: kind for columns in TABLE_COLUMNS.values() for name, kind in columns}
_OWN_TYPES = {"trip_date": "date", **dict.fromkeys([LABEL_COLUMN, "risk_driver_age", "risk_cargo", "risk_speed", "year", "month"], "int")}
ANALYTICAL_SCHEMA = ", ".join(f"{c} {_OWN_TYPES.get(c) or _SOURCE_TYPES.get(c, 'double')}" for c in ANALYTICAL_COLUMNS)

# Missing-value tokens in delivered CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "None", "null", "NaN")
