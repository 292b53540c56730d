"""Writers: fact topics, routed topics, day-partitioned files, the cart lake
table, serving tables and the audit store.

Every writer is idempotent per batch or per partition, so a retried task or
a replayed micro-batch leaves the target as one clean run would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.logs import day_bucket


def to_topic_rows(df: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """``(key, value)`` rows of a topic: the row as JSON, keyed for upsert topics."""
    cols = [F.to_json(F.struct(*df.columns)).alias("value")]
    if key_cols:
        cols.insert(0, F.to_json(F.struct(*key_cols)).alias("key"))
    return df.select(*cols)


def write_topic(df: DataFrame, path: str, key_cols: list[str] | None = None,
                mode: str = "append") -> None:
    """Append rows as JSON lines to a topic folder (at least once)."""
    to_topic_rows(df, key_cols).write.mode(mode).format("json").save(path)


def write_kafka(df: DataFrame, servers: str, topic: str, key_cols: list[str] | None = None) -> None:
    """Append rows as JSON records to a Kafka topic (needs the Kafka connector)."""
    (to_topic_rows(df, key_cols).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def write_routed(df: DataFrame, path: str, topic_col: str = "sink_table") -> None:
    """Each row goes to the topic named by ``topic_col``: one folder per topic."""
    rows = df.select(F.col(topic_col), F.to_json(F.struct(*[c for c in df.columns if c != topic_col])).alias("value"))
    rows.write.mode("append").partitionBy(topic_col).format("json").save(path)


def write_day_partitioned(lines: DataFrame, path: str, load: str, value_col: str = "value",
                          max_records_per_file: int = 1_000_000) -> None:
    """Write raw lines under ``day=yyyyMMdd/load=<load>`` folders; unreadable ones under ``day=error_bucket``.

    Each load adds to the days it holds lines of; writing the same ``load``
    again replaces only what that load wrote. A day of any size is spread over
    several tasks.
    """
    out = lines.where(F.col(value_col).isNotNull()).select(
        day_bucket(F.col(value_col)).alias("day"), F.lit(load).alias("load"), F.col(value_col).alias("value"))
    (out.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("day", "load").text(path))


def _one_of(partition_col: str, rows: DataFrame) -> Column:
    """True in the partitions that ``rows`` touch, the one of null values included. Their names are fetched, for pruning."""
    touched = [r[0] for r in rows.select(partition_col).distinct().collect()]
    named = F.col(partition_col).isin([t for t in touched if t is not None])
    return named | F.col(partition_col).isNull() if None in touched else named


def write_serving(df: DataFrame, path: str, keys: list[str], batch_id: int | None = None,
                  partition_col: str | None = "cur_date") -> None:
    """Load summary rows into a serving table keyed by ``keys``, in snake_case, replay-safe.

    Rows are upserted: each key keeps the values of the latest loaded batch,
    so loading the same batch twice changes nothing. The table is partitioned
    by ``partition_col`` (the summary date) and only the partitions a batch
    touches are read and rewritten.
    """
    spark = df.sparkSession
    new = df.toDF(*[_snake(c) for c in df.columns])
    keys = [_snake(k) for k in keys]
    part = partition_col if partition_col in new.columns else None
    new = new.withColumn("_batch", F.lit(batch_id if batch_id is not None else 0).cast("long"))
    if _exists(spark, path):
        old = spark.read.parquet(path)
        if part:
            old = old.withColumn(part, F.col(part).cast("string"))
            old = old.where(_one_of(part, new))
        merged = (old.select(*new.columns).unionByName(new)
                  .withColumn("_rn", F.row_number().over(_latest_batch_window(keys)))
                  .where("_rn = 1").drop("_rn"))
        # Cut the lineage to the files about to be replaced.
        merged = merged.checkpoint()
    else:
        merged = new
    w = merged.write.mode("overwrite")
    if part:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(part)
    w.parquet(path)


def read_serving(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The serving table without its helper fields (partition values read as text)."""
    t = spark.read.parquet(path).drop("_batch")
    if "cur_date" in t.columns:
        t = t.withColumn("cur_date", F.col("cur_date").cast("string"))
    return t.select(*columns) if columns else t


def merge_differences(differences: DataFrame, path: str, keys: list[str], measures: list[str], batch_id: int,
                      partition_col: str = "day") -> None:
    """Add signed differences to the totals of a serving table, replay-safe.

    Each row of the table remembers the last batch it took in, so a batch that is
    merged again, also after a stop half-way, changes nothing. Nulls in ``keys``
    are values of their own. Only the partitions that the batch touches are
    rewritten. Rows whose totals fell to zero stay as zeros; ``read_totals`` leaves them out.
    """
    spark = differences.sparkSession
    new = differences.groupBy(partition_col, *keys).agg(*[F.sum(m).alias(f"_d_{m}") for m in measures])
    new = new.select(partition_col, *keys, F.lit(True).alias("_new"), F.lit(batch_id).cast("long").alias("_batch"),
                     *[F.col(f"_d_{m}").cast(differences.schema[m].dataType).alias(m) for m in measures])
    if not _exists(spark, path):
        merged = new.drop("_new")
    else:
        # The schema is given, as Spark would guess the type of partition values.
        old = spark.read.schema(new.drop("_new").schema).parquet(path).where(_one_of(partition_col, new)).withColumn("_new", F.lit(False))
        taken = F.coalesce(F.max(F.when(~F.col("_new"), F.col("_batch"))) >= batch_id, F.lit(False))
        total = lambda m: (F.coalesce(F.sum(F.when(~F.col("_new"), F.col(m))), F.lit(0))
                           + F.when(taken, 0).otherwise(F.coalesce(F.sum(F.when(F.col("_new"), F.col(m))), F.lit(0))))
        merged = old.select(*new.columns).unionByName(new).groupBy(partition_col, *keys).agg(
            F.max("_batch").alias("_batch"), *[total(m).cast(differences.schema[m].dataType).alias(m) for m in measures])
        # Cut the lineage to the files about to be replaced.
        merged = merged.checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def read_totals(spark: SparkSession, path: str, schema: str, counts: list[str]) -> DataFrame:
    """The rows of a table of totals in which any of ``counts`` is above zero.

    The columns are named by ``schema``, so that a table without rows can be read.
    """
    some = F.lit(False)
    for c in counts:
        some = some | (F.col(c) > 0)
    return spark.read.schema(schema).parquet(path).where(some)


def _latest_batch_window(keys: list[str]):
    from pyspark.sql import Window
    return Window.partitionBy(*keys).orderBy(F.col("_batch").desc())


def _snake(name: str) -> str:
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i and name[i - 1] != "_":
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def merge_partial_update(spark: SparkSession, updates: DataFrame, path: str, keys: list[str],
                         cols: list[str], partition_col: str = "ds") -> None:
    """Merge change rows into a lake table partitioned by ``partition_col``.

    Per key every column keeps its latest non-null value by ``(ts_ms, seq)``;
    each column's version is stored beside it (``_v_<col>``), so merging
    batches in any order gives the same table. Only partitions that the
    batch touches are rewritten (dynamic partition overwrite).
    """
    order = F.struct("ts_ms", "seq")
    new = updates.select(*keys, order.alias("_v"),
                         *[F.col(c) for c in cols],
                         *[F.when(F.col(c).isNotNull(), order).alias(f"_v_{c}") for c in cols])
    if _exists(spark, path):
        old = (spark.read.parquet(path).withColumn(partition_col, F.col(partition_col).cast("string"))
               .where(_one_of(partition_col, updates)))
        new = new.unionByName(old.select(*new.columns))
    aggs = [F.max("_v").alias("_v")]
    for c in cols:
        aggs += [F.max_by(c, f"_v_{c}").alias(c), F.max(f"_v_{c}").alias(f"_v_{c}")]
    merged = new.groupBy(*keys).agg(*aggs)
    if _exists(spark, path):
        # Cut the lineage to the files about to be replaced.
        merged = merged.checkpoint()
    (merged.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def read_lake(spark: SparkSession, path: str, cols: list[str], partition: str | None = None,
              partition_col: str = "ds") -> DataFrame:
    """The lake table (optionally one partition, pruned at the scan) without version fields."""
    # Partition values are text (day names), whatever type the folder names suggest.
    t = spark.read.parquet(path).withColumn(partition_col, F.col(partition_col).cast("string"))
    if partition is not None:
        t = t.where(F.col(partition_col) == partition)
    return t.select(*[F.col("_v.ts_ms").alias("ts_ms") if c == "ts_ms" else F.col(c) for c in cols])


def upsert_store(df: DataFrame, path: str, key: str, order_col: str) -> None:
    """Upsert rows by ``key`` into a Parquet store (latest ``order_col`` wins)."""
    spark = df.sparkSession
    rows = df
    if _exists(spark, path):
        rows = spark.read.parquet(path).unionByName(df)
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*df.columns), order_col).alias("_l")).select("_l.*")
    if _exists(spark, path):
        latest = latest.checkpoint()
    latest.write.mode("overwrite").parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "append") -> None:
    """Write summary rows to a SQL serving store, snake_case names."""
    w = df.toDF(*[_snake(c) for c in df.columns]).write.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode(mode).save()


def write_dimension_tables(dims: DataFrame, path: str) -> None:
    """Write each dimension table keyed by row key: one folder per sink table, rows sorted by key.

    A table of any size is spread over several tasks.
    """
    (dims.hint("rebalance", "sink_table").sortWithinPartitions("sink_table", "row_key")
     .write.mode("overwrite").partitionBy("sink_table").parquet(path))
