"""From raw documents to sampled token sequences, in five stages.

Toxic and poor documents go, one document of each group of near copies stays, sources are levelled, and what is left
is cut into pieces. ``run`` writes every stage's result to the shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import jaccard_join, quality, segmentation, source_mixing, toxicity
from changeflow.llm.jobs import SAMPLES, learned_from, piece_model, tokenizer_file
from changeflow.llm.labelled import labelled_texts, scorer
from changeflow.session import run_folder
from changeflow.sinks.files import write_and_read
from changeflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    sample = labelled_texts(docs, read_table(spark, sf_dir, "labels"), "toxic", learned_from(3, 1))
    return docs.where(scorer(spark, toxicity.fit(sample))("text") < toxicity.THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    sample = labelled_texts(docs, read_table(spark, sf_dir, "labels"), "quality", learned_from(3, 1))
    return docs.where(scorer(spark, quality.fit(sample))("text") >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jaccard_join.keep_one_of_each_group(spark, docs)


def level_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of smaller sources more often, in the order of the run."""
    mixed = source_mixing.mix_sources(spark, docs, tokenizer_file())
    return mixed.repartitionByRange("_place").sortWithinPartitions("_place").select(docs.columns)


def cut_into_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled pieces of every use of a document, with its place in the run: sort by ``part`` and ``row``.

    The run's order is that of the rows in the files of ``docs``. A document used again is cut anew.
    """
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("int").alias("part")
    placed = docs.select(F.struct("doc_id", part, F.col("_metadata.row_index").alias("row")).alias("use"), "text")
    return segmentation.sample_segmentations(spark, placed, piece_model(), SAMPLES, "use").select("use.*", "rank", "pieces", "log_prob", "log_inclusion", "restored")


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near copies", drop_near_copies), ("source mixing", level_sources),
          ("segmentation", cut_into_pieces)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(spark, stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
