"""Scores by rank over tables too large to sort in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 256


def score_steps(rows: DataFrame, measure: str, parts: int = 5) -> list:
    """The values from which on a row scores 2, 3 and so on up to ``parts``.

    A row's score is 1 plus the whole part of ``parts`` x (rows with a smaller value) / (all rows), exactly.
    Values are counted, dealt into slices of about equal size and ranked in each slice on its own.
    ``measure`` is a number or date without nulls; a step that no value reaches is left out.
    """
    counts = rows.groupBy(F.col(measure).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    edges = counts.agg(F.percentile_approx("value", [i / SLICES for i in range(1, SLICES)])).first()[0]
    if not edges:
        return []
    bounds = F.array(*[F.lit(e) for e in sorted(set(edges))])
    counts = counts.withColumn("slice", F.size(F.filter(bounds, lambda edge: edge < F.col("value"))))
    sizes = {r.slice: r.n for r in counts.groupBy("slice").agg(F.sum("n").alias("n")).collect()}
    *before, total = accumulate((sizes.get(i, 0) for i in range(max(sizes) + 1)), initial=0)
    inside = Window.partitionBy("slice").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.element_at(F.array(*[F.lit(b).cast("long") for b in before]), F.col("slice") + 1) + F.coalesce(F.sum("n").over(inside), F.lit(0))
    ranked = counts.select("value", smaller.alias("smaller"))
    steps = ranked.agg(*[F.min(F.when(F.col("smaller") * parts >= k * total, F.col("value"))) for k in range(1, parts)]).first()
    return [s for s in steps if s is not None]


def score(measure: str, steps: list) -> Column:
    """The score of each row by the steps of ``score_steps``."""
    return sum((F.when(F.col(measure) >= F.lit(s), 1).otherwise(0) for s in steps), F.lit(1)).cast("int")
