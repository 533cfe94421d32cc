"""Turns the documents into training sequences: filter, deduplicate, decontaminate, mix, encode.

Each stage takes (spark, docs, data folder) and works on all that the stage before it kept. Stages pass whole
texts to Python in batches of at most BATCH_BYTES, since every task holds some of them in both processes."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm.decontamination import remove_leaking_documents
from shelfline.llm.mixing import mix_documents
from shelfline.llm.similarity_join import keep_one_of_each_class
from shelfline.llm.token_shards import write_for_training
from shelfline.llm.toxicity import remove_toxic_documents
from shelfline.session import materialize, new_work_dir
from shelfline.tables import read_table


BATCH_BYTES = 4 << 20


def _bound_batches(spark: SparkSession) -> None:
    """Holds for the session, as a stage runs only when its result is written."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that score as toxic."""
    _bound_batches(spark)
    return remove_toxic_documents(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each class of similar texts."""
    _bound_batches(spark)
    return keep_one_of_each_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    _bound_batches(spark)
    return remove_leaking_documents(docs, read_table(spark, data_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draws documents to the target weights of domains, languages and sources."""
    return mix_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes the documents into sequences in training order and writes them as shard files."""
    _bound_batches(spark)
    return write_for_training(docs, new_work_dir(spark, "shards"))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents; each stage's result is written and read back."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
