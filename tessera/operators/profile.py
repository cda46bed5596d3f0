"""Table profiling: class frequencies, column completeness and summary statistics.

Each profile is one aggregation pass whose partial results combine map-side; the per-column
rows are produced afterwards by unpivoting the single result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """``position, <col>, n``: non-null values by frequency, ties by the smaller value."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col(col).asc())
    return counts.select(F.row_number().over(order).alias("position"), col, "n")


def sql_type_name(data_type) -> str:
    """SQL name of a column type; a timestamp without zone is reported as plain 'timestamp'."""
    name = data_type.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def table_info(df: DataFrame) -> DataFrame:
    """``column, type, non_null, n_rows`` for every column, in table order."""
    fields = df.schema.fields
    totals = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(F.lit(i).alias("ord"), F.lit(f.name).alias("column"), F.lit(sql_type_name(f.dataType)).alias("type"),
                 F.col(f"__nn{i}").alias("non_null"), F.col("__rows").alias("n_rows"))
        for i, f in enumerate(fields)
    ]
    return totals.select(F.inline(F.array(*rows))).orderBy("ord").drop("ord")


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column, count, mean, std, min, q25, median, q75, max`` over non-null values.

    Quantiles interpolate linearly at position (count - 1) x p.  The exact ``percentile``
    aggregate keeps one counter per distinct value, so it suits measures with few distinct
    values (ages, flags, page counts); use ``percentile_approx`` for continuous measures.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).alias("ord"), F.lit(c).alias("column"), F.col(f"c{i}").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"c{i}") >= 2, F.col(f"s{i}")).alias("std"),
            F.col(f"lo{i}").alias("min"), F.get(F.col(f"q{i}"), 0).alias("q25"),
            F.get(F.col(f"q{i}"), 1).alias("median"), F.get(F.col(f"q{i}"), 2).alias("q75"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return one.select(F.inline(F.array(*rows))).orderBy("ord").drop("ord")
