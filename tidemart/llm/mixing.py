"""Mix sources to target weights by Pareto order sampling.

Each source gets a share of all words. A source that must give more than its
size gives whole copies of every document first; what is left is a sample in
which document i is included with a wanted probability p_i. Pareto sampling
ranks the documents by u/(1-u) divided by p/(1-p), with a fixed random u per
document, and takes them in that order. Everything runs as DataFrame
operations, and only bounded buckets of ranks are ever sorted in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tidemart.session import staged


# Weights of the sources in order of name, repeated.
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Documents of a source that share a bucket of ranks, on average.
BUCKET_ROWS = 500


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.translate(spaced, " \t\n\x0b\x0c\r", "")).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Add each source's ``target`` to ``sizes`` (source, source_size), one row per source.

    The targets follow the weights and add up to all sizes. None is above
    ``most`` times its source's size: the excess is shared among the others by
    weight, again until none is above. That sets the sources in order of
    size / weight: a source is at its limit when its fair share of what those
    before it leave over is more than the limit allows.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    choices = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(choices, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rate = ranked.withColumn("rate", left / weight)
    full = rate.withColumn("full", F.col("rate") * F.col("weight") >= most * F.col("source_size"))
    common = full.withColumn("common", F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), F.col("rate")))).over(everything)["rate"])
    return common.select("source", "source_size", F.when(F.col("full"), most * F.col("source_size")).otherwise(
        F.col("common") * F.col("weight")).cast("double").alias("target"))


def mix_sources(df: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, id_column: str = "doc_id",
                text: str = "text", source: str = "source", odds_weight: Column | None = None) -> DataFrame:
    """How much of each document the mix takes: (``id_column``, row_hash, size, source_size,
    target, copies, taken).

    Sources follow each other by name, null last. ``copies`` is a whole number
    from 0 to ``most``, and ``taken`` is ``copies * size``. Documents of one
    source are equally likely unless ``odds_weight``, a positive column, makes
    the inclusion odds unequal. The random numbers depend on id and text alone,
    so reruns agree; ``row_hash`` is the hash of both that tells
    rows apart. Rows with equal ids are documents of their own; a document
    without words is never taken.
    """
    odds = F.lit(1.0) if odds_weight is None else F.greatest(odds_weight.cast("double"), F.lit(1e-9))
    docs = staged(df.select(F.col(id_column).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                            F.xxhash64(F.col(id_column), F.col(text)).alias("hash"), F.coalesce(odds, F.lit(1.0)).alias("odds")), "sizes")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    plan = targets(sizes=sources.drop("rows"), weights=weights, most=most).withColumnRenamed("source", "name").join(
        sources.select(F.col("source").alias("name2"), "rows"), F.col("name").eqNullSafe(F.col("name2"))).drop("name2")
    plan = staged(plan.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0))
                  .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "plan")
    share = F.least(F.greatest(F.col("rest") / F.greatest(F.col("source_size"), F.lit(1)), F.lit(1e-9)), F.lit(1 - 1e-9))
    chance = share / (1 - share) * F.col("odds")
    uniform = (F.pmod("hash", F.lit(2 ** 52)) + 0.5) / 2.0 ** 52
    # Rank r = odds of u / odds of p; r / (1 + r) orders the same and lies between 0 and 1.
    rank = uniform / (1 - uniform) / chance
    ranked = docs.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "rank", rank).withColumn("bucket", F.floor(_even(F.col("rank"), share) * F.ceil(F.col("rows") / BUCKET_ROWS)).cast("long"))
    ranked = staged(ranked.select("id", "source", "size", "hash", "rank", "bucket", "source_size", "target", "whole", "rest"), "ranked")
    # Words before each bucket, from one row per source and bucket.
    sums = ranked.groupBy("source", "bucket", "rest").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("bucket")
    sums = sums.withColumn("before", F.sum("words").over(running) - F.col("words"))
    # Buckets below the target are taken whole; in the one that crosses it, documents are taken in order of rank while they fit.
    edge = sums.where("before < rest and before + words >= rest").select(F.col("source").alias("edge_source"), F.col("bucket").alias("edge"), "before")
    at_edge = F.col("source").eqNullSafe(F.col("edge_source"))
    joined = ranked.join(edge, at_edge, "left")
    inside = joined.where("bucket = edge and size > 0").groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("rank", "hash", "id", "size"))).alias("docs"), F.first(F.col("rest") - F.col("before")).alias("room"))
    fitted = inside.select(F.expr("""aggregate(docs, struct(room as room, cast(array() as array<struct<id:bigint,hash:bigint>>) as chosen),
        (a, d) -> if(d.size <= a.room, struct(a.room - d.size as room, array_append(a.chosen, struct(d.id as id, d.hash as hash)) as chosen), a)).chosen""").alias("chosen"))
    chosen = fitted.select(F.explode("chosen").alias("c")).select(F.col("c.id").alias("chosen_id"), F.col("c.hash").alias("chosen_hash")).distinct()
    marked = joined.join(chosen, F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("hash") == F.col("chosen_hash")) & (F.col("bucket") == F.col("edge")), "left")
    extra = F.when(F.col("bucket") == F.col("edge"), F.col("chosen_hash").isNotNull()).otherwise(
        F.when(F.col("edge").isNull(), F.col("rest") >= F.col("source_size")).otherwise(F.col("bucket") < F.col("edge")))
    copies = F.when(F.col("size") > 0, F.least(F.col("whole") + extra.cast("int"), F.lit(most))).otherwise(0).cast("int")
    return marked.select(F.col("id").alias(id_column), F.col("hash").alias("row_hash"), "size", "source_size", "target", copies.alias("copies")).withColumn(
        "taken", F.col("copies") * F.col("size"))


def _even(rank: Column, share: Column) -> Column:
    """The rank on a scale from 0 to 1 that spreads documents of equal odds evenly."""
    odds = rank * share / (1 - share)
    return odds / (1 + odds)
