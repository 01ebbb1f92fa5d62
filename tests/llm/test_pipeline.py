"""The stages keep clean documents and act on what the stage before kept."""

import corpus_pipeline
from corpus_pipeline import STAGES
from sanitas.llm.shared import stored


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    columns = docs.columns
    for name, stage in STAGES:
        assert docs.columns == columns, name
        docs = stored(stage(spark, docs, sf0001))
        counts.append(docs.count())
    assert counts[1] >= 0.98 * counts[0] and 0.5 * counts[1] < counts[2] < counts[1] and counts[3] >= 0.95 * counts[2]
    assert docs.where("length(ids) = 0").count() == 0


def test_empty_and_odd_documents(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
    # made up: nulls in every column and repeated rows
    odd = docs.limit(60).selectExpr("nullif(doc_id, 3) as doc_id", "nullif(text, '') as text", "if(doc_id % 7 = 0, null, lang) as lang", "if(doc_id % 5 = 0, null, source) as source", "n_chars")
    odd.union(odd.limit(9)).union(odd.limit(2).selectExpr("doc_id", "cast(null as string)", "lang", "source", "n_chars")).write.parquet(f"{tmp_path}/odd/documents.parquet")
    got = corpus_pipeline.run(spark, f"{tmp_path}/odd")
    assert got.count() > 20 and got.where("ids is null").count() == 0
