"""The operators applied to a folder of tables, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import (embedding_dedup, hamming_search, jaccard_join, language_spans, packing, quality, segmentation,
                            source_mixing, token_counts, toxicity, url_rules)
from changeflow.llm.labelled import labelled_texts, scorer
from changeflow.llm.text import crc_fold
from changeflow.sources.tables import read_table

#: Verdict, host, start of path.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
NEIGHBOURS = 10
SAMPLES = 2
TOKEN_LIMIT = 512


def learned_from(folds: int, held_out: int) -> Column:
    """True for documents that models may learn from; one fold by the id's CRC-32 is held out."""
    return crc_fold("doc_id", folds) != held_out


def piece_model(tokenizer_dir: str | None = None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def tokenizer_file(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url."""
    return url_rules.judge_urls(spark, read_table(spark, data_dir, "pages"), URL_RULES)


def nearest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings by binary code, for every vector whose id is divisible by 20, among all vectors."""
    codes = hamming_search.sign_codes(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return hamming_search.nearest(spark, codes, codes.where("id % 20 = 0"), NEIGHBOURS)


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two different sampled segmentations of every document, as piece ids."""
    return segmentation.sample_segmentations(spark, read_table(spark, data_dir, "documents"), piece_model(), SAMPLES)


def _scored(spark: SparkSession, data_dir: str, module, label: str, least: float) -> DataFrame:
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    sample = labelled_texts(docs, labels, label, learned_from(3, 1))
    score = scorer(spark, module.fit(sample))("text")
    return (docs.select("doc_id", score.alias("score"))
            .select("doc_id", (~learned_from(3, 1)).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; 0.5 and more is good."""
    return _scored(spark, data_dir, quality, "quality", 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; 0.7 and more is toxic."""
    return _scored(spark, data_dir, toxicity, "toxic", toxicity.THRESHOLD)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return jaccard_join.similar_groups(spark, read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit."""
    counts = token_counts.token_counts(spark, read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with the spans of each language in it."""
    found = language_spans.predict_languages(spark, read_table(spark, data_dir, "documents"), learned_from(4, 2))
    return found.select("doc_id", (~learned_from(4, 2)).alias("held_out"), "lang_pred", "score", "spans")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every use of a document in a training run that levels the sources: its pass and its place in the run."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return source_mixing.mix_sources(spark, docs, tokenizer_file()).select("doc_id", "source", F.col("_pass").alias("pass"), F.col("_place").alias("place"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return embedding_dedup.near_duplicates(spark, read_table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens, with a checksum of its token ids."""
    pieces = packing.token_pieces(spark, read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir, "word_bpe_49k.json"))
    pieces = pieces.select("doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"))
    return packing.pack(spark, pieces)
