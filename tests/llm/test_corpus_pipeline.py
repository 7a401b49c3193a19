"""The pipeline's stages keep what they should and pass on all columns; all texts are made up."""

import os
import sys
import tempfile

import corpus

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages(spark):
    folder = tempfile.mkdtemp(prefix="cobuy-case-")
    rows = [(*r, "extra", i) for i, r in enumerate(corpus.rows())]
    docs = spark.createDataFrame(rows, corpus.SCHEMA + ", n_words string, key_id long")  # names that operators use as well
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark = next(r[1] for r in rows if r[1] and 600 < len(r[1]) < 3000)
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = docs
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        before = {r.text for r in kept.collect()}
        stage(spark, kept, folder).write.parquet(f"{folder}/{number}")
        kept = spark.read.parquet(f"{folder}/{number}")
        assert kept.columns == docs.columns
        after = [r.text for r in kept.collect()]
        assert set(after) <= before and after
        if number in (1, 2):
            assert len(after) == len(set(after))
        if number == 2:
            assert benchmark in before and benchmark not in after
    assert corpus_pipeline.run(spark, folder).count() == kept.count()


def test_token_files_keep_the_order_of_the_mix(spark):
    folder = tempfile.mkdtemp(prefix="cobuy-case-") + "/mix"
    mixed = [(i * 37 % 101, f"text {i * 37 % 101}") for i in range(303)]
    spark.createDataFrame(mixed, "doc_id long, text string").coalesce(1).write.option("maxRecordsPerFile", 40).parquet(folder)
    got = corpus_pipeline.write_tokens(spark, spark.read.parquet(folder), folder).orderBy("start").collect()
    assert [r.doc_id for r in got] == [i for i, _ in mixed]
