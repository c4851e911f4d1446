"""Map misspelt category values to the listed ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.schemas import CATEGORIES
from riskflow.sources.tables import read_sources

# White space of any script, and the hyphens: ASCII, U+2010 and the unbroken U+2011.
IGNORED = "(?U)[\\s   ‐‑-]"


def compared(text: Column) -> Column:
    """The text as spellings are compared: in lower case, without white space and hyphens."""
    return F.regexp_replace(F.lower(text), IGNORED, "")


def nearest_listed(value: Column, listed: Sequence[str]) -> Column:
    """Struct of the fewest edits to a listed value, and that value if it is near and no other is as near."""
    options = F.array(*[F.struct(F.levenshtein(compared(value), compared(F.lit(v))).alias("distance"), F.lit(v).alias("value")) for v in listed])
    best = F.array_min(options)
    longer = F.greatest(F.length(compared(value)), F.length(compared(best["value"])))
    alone = F.size(F.filter(options, lambda o: o["distance"] == best["distance"])) == 1
    return F.struct(best["distance"].alias("distance"), F.when(alone & (best["distance"] * 4 <= longer), best["value"]).alias("repaired"))


def spelling_report(df: DataFrame, table: str, column: str, listed: Sequence[str]) -> DataFrame:
    """Every distinct value of a category column with its rows and the listed value it stands for, NULL where that isn't clear.

    Values are counted before they are compared, so the work grows with the spellings, not the rows.
    """
    counted = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    return counted.withColumn("_near", nearest_listed(F.col("value"), listed)).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows", "_near.distance", "_near.repaired"
    )


def repair_category_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spellings of all seven category columns and what each is repaired to."""
    tables = read_sources(spark, data_dir)
    return reduce(DataFrame.union, [spelling_report(tables[table], table, column, listed) for table, column, listed in CATEGORIES])
