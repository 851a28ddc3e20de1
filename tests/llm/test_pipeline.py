import corpus_pipeline


def test_each_stage_takes_effect(spark, words, tmp_path):
    item = words(30, 1) + " the of and"
    good = words(200, 2) + " the of and to"
    near = good.replace(good.split()[99], "changed", 1)
    leaking = f"{words(100, 3)} the of and {item}"
    rows = [(1, good), (2, near), (3, leaking), (4, "short"), (5, None), (6, words(300, 4) + " the of and to")]
    docs = [(i, t, "en", "s", len(t or "")) for i, t in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in table.select("doc_id").collect()))
    assert kept == [[1, 2, 3, 6], [1, 3, 6], [1, 6]]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 6}


def test_one_row_of_each_class_stays_whatever_its_id(spark, words):
    a, b, c, d = (words(100, s) for s in range(4))
    rows = [(1, a), (1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, d), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    expected = [(1, a), (2, b), (None, c), (None, d), (None, None)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))


def test_stages_keep_columns_of_any_name_and_odd_rows(spark, words):
    """Columns named like those that a stage makes keep their values; empty tables pass through."""
    good = words(200, 2) + " the of and to"
    names = "doc_id long, text string, quality string, kept int, row_key string, class_id int"
    rows = [(1, good, "q", 5, "r", 7), (2, good, "q", 6, "s", 8), (3, None, None, None, None, None), (4, words(20_000, 3) + " the of and to", "", 0, "", 0)]
    docs = spark.createDataFrame(rows, names)
    judged = corpus_pipeline.keep_good_quality(spark, docs, "")
    assert judged.columns == docs.columns and {tuple(r) for r in judged.collect()} == {rows[0], rows[1], rows[3]}
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert single.columns == docs.columns and {tuple(r) for r in single.collect()} == {rows[0], rows[2], rows[3]}
    for stage in (corpus_pipeline.keep_good_quality, corpus_pipeline.keep_one_of_near_duplicates):
        assert stage(spark, docs.limit(0), "").collect() == []
