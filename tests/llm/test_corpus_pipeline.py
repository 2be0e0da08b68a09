"""Stages of the corpus pipeline on small inputs."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_stay_when_no_language_can_be_learnt(spark):
    docs = spark.createDataFrame([(1, "some words", None, "s", 10), (2, "Слова", None, "s", 5), (3, "12 !?", None, "s", 5), (4, None, None, "s", 0)], DOCS)
    got = corpus_pipeline.identify_languages(spark, docs, "")
    assert sorted((r.doc_id, r.lang) for r in got.collect()) == [(1, None), (2, None)]


def test_rows_with_missing_and_repeated_ids_are_judged_by_their_text(spark, tmp_path):
    copied, passage = (" ".join(f"{w}{k}" for k in range(40)) for w in ("copied", "passage"))
    other = [" ".join(f"{w}{k * k}" for k in range(40)) for w in ("apple", "stone", "river")]
    texts = [(None, copied), (5, copied), (5, copied), (3, copied), (3, other[0]), (None, other[1]), (7, passage), (7, other[2]), (None, passage + " end")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts], DOCS)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = {(r.doc_id, r.text) for r in corpus_pipeline.remove_contaminated(spark, docs, str(tmp_path)).collect()}
    assert clean == {(i, t) for i, t in texts if passage not in t}
    left = corpus_pipeline.remove_near_duplicates(spark, docs.where(~docs.text.startswith("passage")), "").collect()
    assert sorted((r.text, r.doc_id or 0) for r in left) == sorted([(copied, 3), (other[0], 3), (other[1], 0), (other[2], 7)])
