"""Stages of the corpus pipeline over small invented rows with repeated and null ids."""

import corpus_pipeline
from tripmill.llm.jaccard_join import near_duplicates

WORDS = [f"w{i}" for i in range(60)]
LONG, NEAR, OTHER = " ".join(WORDS), " ".join(WORDS[:-1]), " ".join(reversed(WORDS))


def kept(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)


def test_near_copies_with_null_and_shared_ids(spark):
    rows = [(None, LONG), (3, NEAR), (3, OTHER), (5, OTHER + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.component_id for r in near_duplicates(docs).collect())) == [3, 3, 3, 3]
    assert kept(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == [(3, NEAR), (3, OTHER)]


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, LONG), (1, LONG), (None, OTHER), (None, OTHER), (None, None), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert kept(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == sorted([(1, LONG), (None, OTHER), (None, None), (None, None), (2, "")], key=repr)


def test_contaminated_rows_go_whatever_their_id(spark, tmp_path):
    spark.createDataFrame([(1, LONG)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, LONG), (None, "clean"), (4, NEAR), (4, OTHER)], "doc_id long, text string")
    assert kept(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))) == sorted([(None, "clean"), (4, OTHER)], key=repr)


def test_unlabelled_texts_stay(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(["clean text", None, "", "12 !"])], "doc_id long, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert kept(corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))) == [(0, "clean text")]


def test_every_stage_gives_columns_back_whatever_their_names(spark, tmp_path):
    # Invented texts and an invented address.
    texts = ["the cat and the dog and the bird " + LONG, "mail a.b@c.de to the owner of the cat", None, "", "clean text of the house"]
    rows = [(i, t, "en", "web", len(t or ""), f"k{i}", i, [i], "n") for i, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, _key string, key long, _spans array<int>, row string"
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, LONG)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[1:4]:
        out = stage(spark, docs, str(tmp_path))
        assert out.dtypes == docs.dtypes, name
        assert sorted((r["doc_id"], r["_key"], r["key"], r["_spans"][0], r["row"]) for r in out.collect()) == \
            [(i, f"k{i}", i, i, "n") for i in range(len(texts)) if name != "benchmark decontamination" or i]
    redacted = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.redact_personal_data(spark, docs, "").collect()}
    assert redacted[1] == ("mail [EMAIL] to the owner of the cat", 36) and redacted[2] == (None, None)


def test_whole_pipeline_over_few_rows_and_none(spark, tmp_path):
    rows = [(1, LONG + " Clean", "en"), (2, LONG + " clean", "en"), (3, OTHER, "en"), (4, "12", "en"), (5, None, None), (6, "house of cards", "en")]
    for name, some in (("few", rows), ("none", [])):
        folder = tmp_path / name
        spark.createDataFrame(some, "doc_id long, text string, lang string").write.parquet(str(folder / "documents.parquet"))
        spark.createDataFrame([(1, OTHER)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
        out = corpus_pipeline.run(spark, str(folder))
        assert sorted(r.doc_id for r in out.collect()) == ([1, 6] if some else [])
        assert out.filter("not lossless").count() == 0
