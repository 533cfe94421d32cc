"""Publishing keyed JSON messages to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.catalog import with_scalar


def write_topic(messages: DataFrame, topic: str, batch: str, path: str, bootstrap_servers: str | None = None) -> None:
    """Publish ``key``/``value`` messages to ``topic`` once, however often the same ``batch`` is published.

    Without servers the topic is a folder of Parquet rows below ``path``, and a batch replaces its own. With
    Kafka, ``path`` keeps a record of the published batches, and a recorded one is not sent again; only a
    batch whose sending broke off is sent again as a whole."""
    out = messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    folder = f"{path}/topic={topic}/batch={batch}"
    if bootstrap_servers:
        spark = messages.sparkSession
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
        if done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
            return
        out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
        out = out.limit(0)
    out.write.mode("overwrite").parquet(folder)


def continue_topic(existing: DataFrame, messages: DataFrame, path: str) -> None:
    """Write ``messages`` (key, value, seq) to ``path`` in the topic's envelope, after all messages of
    ``existing``: offsets rise with seq, and a key keeps to one partition. The folder belongs to these
    messages alone, so that writing it again repeats none."""
    end = existing.agg(
        F.coalesce(F.max("topic"), F.lit("items")).alias("topic"),
        F.coalesce(F.max("partition") + 1, F.lit(1)).alias("_partitions"),
        F.coalesce(F.max("offset"), F.lit(-1)).alias("_last"),
        F.max("timestamp").alias("_latest"),
    )
    first = messages.agg(F.min("seq").alias("_first"))
    placed = with_scalar(with_scalar(messages, end), first)
    placed.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        F.pmod(F.xxhash64("key"), "_partitions").cast("int").alias("partition"),
        (F.col("_last") + 1 + F.col("seq") - F.col("_first")).alias("offset"),
        F.greatest(F.current_timestamp(), F.col("_latest") + F.expr("INTERVAL 1 SECOND")).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).write.mode("overwrite").parquet(path)


def read_published(spark, topic: str, path: str) -> DataFrame:
    """Messages written to ``topic`` under ``path`` by ``write_topic``."""
    return spark.read.parquet(f"{path}/topic={topic}").select("key", "value")
