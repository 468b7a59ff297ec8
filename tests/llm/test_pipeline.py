"""The whole pipeline on the small tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from telemetra.session import read_table


def test_pipeline(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, sf0001).cache()
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= before.count()
    pieces = corpus_pipeline.run(spark, sf0001)
    assert pieces.select("doc_id").distinct().count() == kept.count()
    lost = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).where("n <> all")
    assert lost.count() == 0


def test_odd_and_empty_tables(spark, odd_dir, tmp_path):
    """Nulls in any column and repeated rows; then no rows at all."""
    docs = read_table(spark, odd_dir, "documents")
    pieces = corpus_pipeline.run(spark, odd_dir)
    assert 0 < pieces.select("doc_id").distinct().count() <= docs.count()
    lost = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).where("n % all <> 0")
    assert lost.where("doc_id IS NOT NULL").count() == 0
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
