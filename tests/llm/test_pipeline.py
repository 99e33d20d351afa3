"""Each stage of the corpus pipeline does its work on small made-up documents."""

import pytest
from pyspark.sql import functions as F

from changeflow.llm.jobs import piece_model
from changeflow.llm.segmentation import decode

corpus_pipeline = pytest.importorskip("corpus_pipeline")
STAGES = dict(corpus_pipeline.STAGES)


def long_text(n):
    return " ".join(f"w{n}x{k}" for k in range(40))


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Made-up documents: 1 to 3 are near copies, id 9 comes twice, and names of columns clash with those used inside."""
    near = [long_text(1), long_text(1) + " end", "start " + long_text(1)]
    texts = [(1, near[0]), (2, near[1]), (3, near[2]), (4, long_text(4)), (5, ""), (6, None), (9, long_text(9)), (9, long_text(10)), (None, long_text(1))]
    rows = [(i, text, "en", "a" if i == 4 else None, 1, 2, 3, 4) for i, text in texts]
    path = str(tmp_path_factory.mktemp("docs"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epochs int, cut int, set_id int, _id int").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_classifiers_drop_what_they_reject(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    for stage, label, bad in (("toxicity", "toxic", 1), ("quality", "quality", 0)):
        kept = STAGES[stage](spark, documents, sf001)
        assert kept.columns == documents.columns
        judged = documents.select("doc_id").join(labels, "doc_id").join(kept.select("doc_id", F.lit(1).alias("stays")), "doc_id", "left")
        shares = {r[0]: r[1] for r in judged.groupBy(label).agg(F.avg(F.coalesce("stays", F.lit(0)))).collect()}
        assert shares[bad] < 0.4 and shares[1 - bad] > 0.8  # some labels can't be told from the text


def test_one_of_the_near_copies_stays(spark, docs):
    kept = STAGES["near copies"](spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(0, long_text(1)), (1, long_text(1)), (4, long_text(4)), (5, ""), (6, ""), (9, long_text(9)), (9, long_text(10))])


def test_levelled_sources_and_their_pieces(spark, docs, tmp_path):
    mixed = STAGES["source mixing"](spark, docs, "")
    assert mixed.columns == docs.columns and mixed.select("doc_id", "text").distinct().count() == docs.count()
    path = str(tmp_path / "mixed")
    docs.where("doc_id = 4").unionByName(docs.where("doc_id = 4")).write.parquet(path)  # one document, used twice
    pieces = STAGES["segmentation"](spark, spark.read.parquet(path), "")
    rows = pieces.withColumn("text", decode(spark, "pieces", piece_model())).collect()
    assert len(rows) == 4 and len({(r.part, r.row) for r in rows}) == 2 and {r.text for r in rows} == {long_text(4)}
    assert len({tuple(r.pieces) for r in rows}) > 2  # each use has samples of its own
