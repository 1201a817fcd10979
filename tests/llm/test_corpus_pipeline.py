import corpus_pipeline


def test_a_copy_with_a_fifth_of_new_text_goes(spark, make_docs):
    text = " ".join(f"word{i}" for i in range(500))
    longer = text + " " + " ".join(f"new{i}" for i in range(100))
    docs = make_docs([text, longer, "something else"])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_one_row_stays_where_ids_repeat_or_are_null(spark):
    rows = [(1, "one text"), (1, "one text"), (1, "another"), (None, "third"), (None, "third"), (0, "another")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == [(0, "another"), (1, "one text"), (None, "third")]


def test_the_whole_run_keeps_clean_documents_with_their_tokens(spark, tmp_path):
    sentence = "The {0} ship left harbour {0} at dawn, and its crew of {0} slept until the {0} bell rang."
    texts = [sentence.format(name) for name in ("northern", "wooden", "merchant")]
    passage = "which of these twelve rivers flows north through the largest desert of all"
    rows = [*enumerate(texts), (3, texts[0]), (4, "too short"), (5, f"A quiz asked {passage}, and nobody knew."), (6, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = spark.createDataFrame([("q1", passage)], "item_id string, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == list(enumerate(texts))
    assert all(r.n_tokens == len(r.token_ids) // 4 > 10 for r in kept)
