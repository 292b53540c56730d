"""Topic and file sources.

A topic is a table of ``(position, arrival_time, value)`` rows: the app log
topic uses ``log_id`` as position, the change topics ``seq``. In batch a
topic is read from Parquet; in streaming from Kafka or from files landing in
a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

APP_LOGS = "app_logs"
DB_CHANGES = "db_changes"
DIM_CHANGES = "dim_changes"
RULE_CHANGES = "rule_changes"
LEXICON_FILES = "lexicon_files"

LOG_TOPIC_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
CHANGE_TOPIC_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, position: str) -> DataFrame:
    """Spread rows over the cluster when the input has fewer splits than cores.

    A topic stored as a few large files (or one row group) would otherwise
    be parsed by a few tasks. Rows are hash-partitioned on the position
    column, which is unique, so the spread is even and deterministic. Inputs
    with enough splits are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, position)


def read_topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored topic ``(position, arrival_time, value)``, spread for parsing."""
    position = "log_id" if name == APP_LOGS else "seq"
    t = read_table(spark, root, name).select(position, "arrival_time", "value")
    return spread(t, position)


def read_topic_stream(spark: SparkSession, folder: str, schema: T.StructType,
                      files_per_batch: int = 1) -> DataFrame:
    """A topic as a stream of Parquet files landing in ``folder``, oldest first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def read_kafka_topic(spark: SparkSession, servers: str, topic: str,
                     starting: str = "earliest", position_col: str = "seq") -> DataFrame:
    """A Kafka topic as ``(position, arrival_time, value)``; tombstones keep a null value.

    The partition and offset pair becomes the position; needs the Kafka
    connector on the class path.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting)
           .load())
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias(position_col),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("value"),
    )


def read_log_files(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """JSON-lines files appearing in ``folder``, each taken once, as log lines.

    The stream's checkpoint records which files were taken, so a restart
    never reads a file twice. Each line keeps its file and line number.
    """
    r = spark.readStream.format("text")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    lines = r.load(folder)
    return lines.select(F.input_file_name().alias("file"), F.col("value"))


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """A SQL table or query as rows (rules, backfills, summaries read back).

    With ``partition_column`` the read is split into ``partitions`` range
    queries that run in parallel.
    """
    r = spark.read.format("jdbc").option("url", url).option("query" if partition_column is None else "dbtable",
                                                             query if partition_column is None else f"({query}) q")
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column is not None:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
             .option("upperBound", upper).option("numPartitions", partitions or 8))
    return r.load()
