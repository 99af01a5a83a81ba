"""Exact quantiles per group, however large a group is.

Quantile ``q`` of a group of n values interpolates between the sorted values at
0-based positions ``floor((n - 1) q)`` and ``ceil((n - 1) q)``, as Spark's
``percentile`` does. ``percentile`` keeps the distinct values of a group in one
task. Here a summary of bounded error first brackets each quantile. Values inside
a bracket are counted one by one, those between brackets as a whole, so that only
a small share of a group is ever put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from caudal.operators.joins import broadcast_checked

#: The summary's ranks are off by at most one in ACCURACY of a group.
ACCURACY = 2000
#: Share of a group between a quantile and either end of its bracket.
SLACK = 0.002
#: Smaller groups are one bracket: the slack would be less than the two positions that a quantile lies between.
WHOLE = 5000


def group_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """``(*by, n, q)``: per group the count of non-null values and the array of exact quantiles."""
    # As fields of a struct, null keys are equal to each other in joins too.
    values = (df.select(F.struct(F.lit(0).alias("_"), *by).alias("key"), F.col(value).cast("double").alias("v"))
              .where("v IS NOT NULL"))
    ends = [end for p in probs for end in (max(0.0, p - SLACK), min(1.0, p + SLACK))]
    summary = values.groupBy("key").agg(F.count("*").alias("n"), F.percentile_approx("v", ends, ACCURACY).alias("ends"))
    brackets = broadcast_checked(summary.select("key", "n", *[F.get("ends", i).alias(f"end{i}") for i in range(len(ends))]))

    inside, above = F.col("n") < WHOLE, F.lit(0)
    for i in range(0, len(ends), 2):
        inside = inside | F.col("v").between(F.col(f"end{i}"), F.col(f"end{i + 1}"))
        above = above + (F.col("v") > F.col(f"end{i + 1}")).cast("int")
    # Values outside all brackets only need their number; ``above`` tells between which brackets they lie.
    counts = (values.join(brackets, "key").groupBy("key", "n", F.when(inside, F.col("v")).alias("single"),
                                                   F.when(~inside, above).alias("above"))
              .agg(F.count("*").alias("c"), F.min("v").alias("v")))
    until = F.sum("c").over(Window.partitionBy("key").orderBy("v"))
    places = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("until")) & (rank >= F.col("until") - F.col("c")), F.col("v")))

    found = counts.withColumn("until", until).groupBy("key", "n").agg(
        *[value_at(F.floor(p)).alias(f"low{i}") for i, p in enumerate(places)],
        *[value_at(F.ceil(p)).alias(f"high{i}") for i, p in enumerate(places)])
    quantiles = [F.when(F.col(f"low{i}") == F.col(f"high{i}"), F.col(f"low{i}"))
                 .otherwise((F.ceil(p) - p) * F.col(f"low{i}") + (p - F.floor(p)) * F.col(f"high{i}"))
                 for i, p in enumerate(places)]
    return found.select(*[F.col("key").getField(c).alias(c) for c in by], "n", F.array(*quantiles).alias("q"))
