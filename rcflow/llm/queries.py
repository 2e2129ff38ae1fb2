"""Jobs over a folder of tables: each applies one operator, with production settings, to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.llm.alignment import align_tokenizers
from rcflow.llm.language import detect_languages, learn_languages
from rcflow.llm.licenses import scan_licenses
from rcflow.llm.line_dedup import drop_shared_lines
from rcflow.llm.mixing import mix_sources
from rcflow.llm.packing import pack_documents
from rcflow.llm.quality import COUNTS, judge_quality, learn_quality
from rcflow.llm.simhash import simhash_groups
from rcflow.llm.staging import fresh_path
from rcflow.llm.token_files import read_token_files, write_token_files
from rcflow.llm.toxicity import learn_toxicity, score_toxicity
from rcflow.llm.training import labelled_sample, third_of_ids
from rcflow.llm.vector_dedup import similar_vectors


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 3, 1, 2 in turn."""
    mixed = mix_sources(_table(spark, tables, "documents"), weights=(3, 1, 2), share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of each document, how many were dropped because 10 documents share them, and the digest of the rest."""
    out = drop_shared_lines(_table(spark, tables, "documents"), min_docs=10, min_chars=1)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def simhash_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of each document over 3-word shingles, and its group within 3 differing bits."""
    groups = simhash_groups(_table(spark, tables, "documents"), shingle_words=3, max_distance=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def token_file_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents written to token files and read back: place, number and digest of each one's ids."""
    folder = fresh_path(spark, "token-files")
    write_token_files(_table(spark, tables, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    n_tokens = (F.length("ids") / 4).cast("long")
    return read_token_files(spark, folder).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """The pieces of documents in training sequences of 2048 ids, with a digest of each piece's ids."""
    pieces = pack_documents(_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"), length=2048)
    length = (F.length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from two thirds of the ids; ``held_out`` marks the others."""
    docs = _table(spark, tables, "documents")
    held_out = third_of_ids("doc_id") == 1
    found = detect_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents pass the fixed rules and the quality classifier, with the counts that the rules use."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = judge_quality(docs, learn_quality(labelled_sample(docs, _table(spark, tables, "labels"), "quality", most=12_000)))
    return found.select("doc_id", *COUNTS, "base_failed", "kept", "quality")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic each document is, learned from the labels of two thirds of the ids; ``held_out`` marks the others."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    held_out = third_of_ids("doc_id") == 1
    labelled = labelled_sample(docs, _table(spark, tables, "labels").where(~held_out), "toxic", most=20_000)
    found = score_toxicity(docs, learn_toxicity(labelled))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def vector_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Vectors within a cosine of 0.9: links of each and the group that it belongs to."""
    return similar_vectors(_table(spark, tables, "embeddings"), min_cosine=0.9)


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of the byte-level and of the sentencepiece vocabulary go together in each document."""
    docs = _table(spark, tables, "documents")
    found = align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def named_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document names."""
    found = scan_licenses(_table(spark, tables, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
