"""The stages over real tables and over odd rows."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert out.columns == docs.columns
        after = {r.doc_id: r.text for r in out.collect()}
        assert after.keys() <= before.keys()
        assert after != before, name
        assert len(after) > 0.7 * len(before), name
        docs, before = out, after
    assert docs.where(F.char_length("text") != F.col("n_chars")).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == before.keys()


def test_run_survives_nulls_and_an_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    text = "many different words make up this one document so that no rule about short texts can possibly apply to it here"
    rows = [(1, text, None, None, None), (2, None, None, None, None), (3, "", "en", "", 0)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1}
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
