"""The stages from raw documents to packed sequences."""

import corpus_pipeline
from aerolens.llm.tables import read_table


def _odd_rows(spark, folder):
    """Documents with rows that lack every value, repeat an id, or are copies,
    and with a column that has a name which the stages use themselves."""
    docs = read_table(spark, folder, "documents").where("doc_id < 200")
    nothing = docs.limit(1).selectExpr(*[f"CAST(NULL AS {t}) AS {c}" for c, t in docs.dtypes])
    return docs.unionByName(docs.where("doc_id < 20")).unionByName(nothing).selectExpr("*", "'own' AS class_id")


def test_filtering_stages_keep_columns_and_odd_rows(spark, small_dir):
    docs = _odd_rows(spark, small_dir)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert 0 < len(rows) <= docs.count(), name
        assert sum(r["doc_id"] is None for r in rows) == 1, name
        assert {r["class_id"] for r in rows} == {"own"}, name
        assert stage(spark, docs.limit(0), small_dir).count() == 0, name


def test_sequences_hold_what_the_filters_keep(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    docs = {r["doc_id"]: r["text"] for r in read_table(spark, small_dir, "documents").collect()}
    packed = {r["doc_id"] for r in pieces}
    assert packed <= set(docs) and len(packed) >= len(docs) / 2
    texts = [" ".join((docs[i] or "").split()) for i in packed]
    assert len(set(texts)) == len(texts)
    lengths = {}
    for r in pieces:
        lengths[r["doc_id"]] = lengths.get(r["doc_id"], 0) + r["length"]
    assert lengths == {r["doc_id"]: r["doc_tokens"] for r in pieces}


def test_quoted_items_of_common_phrases_are_dropped(spark, tmp_path):
    # Questions made up for the test: all but one number is the same in each.
    items = [(i, f"In which year did team {i:03} win the northern cup for the first time, and who was its captain then?") for i in range(60)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [f"Quiz night. {items[41][1]} Nobody knew.", "We saw them win the northern cup for the first time, and who was its coach?", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert [r["doc_id"] for r in kept.collect()] in ([1], [1, 2])
