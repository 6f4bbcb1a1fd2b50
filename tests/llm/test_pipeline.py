"""The corpus stages on a small folder with odd rows."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    leak = " ".join(f"question{i}" for i in range(30))
    story = " ".join(f"story{i} went" for i in range(40))
    rows = [
        (1, f"{story}\nan ending of its own", "en", None, 1),
        (2, story, "en", "s", 1),
        (3, f"before {leak} after", "en", "s", 1),
        (4, "12 34", "en", "s", 1),
        (5, None, None, None, None),
        (6, "a clean and short text", "en", "s", 22),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == [1, 6]
    assert got[6]["text"] == rows[5][1] and got[6]["lossless"] and got[6]["n_tokens"] == len(got[6]["token_ids"])


def test_stages_accept_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).collect() == []
