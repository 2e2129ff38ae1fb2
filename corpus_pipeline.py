"""From raw documents to packed training sequences.

Each stage takes a Spark session, the documents that the stage before it left
and the folder of tables, and returns the documents that it leaves, in the
columns it got; the last returns pieces of sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.llm.line_dedup import drop_shared_lines
from rcflow.llm.mixing import mix_sources, repeated_texts
from rcflow.llm.packing import pack_documents
from rcflow.llm.queries import tokenizer_file
from rcflow.llm.simhash import one_per_group, simhash_groups
from rcflow.llm.staging import staged
from rcflow.llm.toxicity import learn_toxicity, score_toxicity
from rcflow.llm.training import labelled_sample


def _same_columns(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` in the columns of ``docs``, with the length of each text as it is now."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the grammar, weighed on the labelled ones, does not find toxic."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = learn_toxicity(labelled_sample(docs, labels, "toxic", most=20_000))
    return score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the lines that ten of them share."""
    return _same_columns(drop_shared_lines(docs, min_docs=10, min_chars=1), docs)


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose fingerprints lie within three bits."""
    return one_per_group(docs, simhash_groups(docs, shingle_words=3, max_distance=3)).select(docs.columns)


def in_proportion(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents as often as the mix of their sources takes them, each source's last one cut at its budget."""
    return _same_columns(repeated_texts(mix_sources(docs, weights=(3, 1, 2), share=1.5, max_epochs=2)), docs)


def in_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of all documents in sequences of 2048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), length=2048)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_shared_lines),
    ("simhash dedup", without_copies),
    ("mixing", in_proportion),
    ("packing", in_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in the folder ``tables``, each one's result written before the next reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
