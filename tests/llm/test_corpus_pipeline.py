"""Stages of the corpus pipeline, on texts made up for these tests."""

import random

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ENGLISH = "the river runs through the old town and the people walk along it in the evening"
GERMAN = "der Fluss fließt durch die alte Stadt und die Leute gehen am Abend an ihm entlang"


def test_language_stage_keeps_texts_without_labels(spark):
    texts = [ENGLISH, GERMAN, "12 + 30", None]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1}


def test_language_stage_corrects_labels(spark):
    rows = [(i, f"{text} {i}", lang, "s", 1) for i in range(20) for text, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    docs = spark.createDataFrame([*rows, (100, GERMAN, "en", "s", 1), (101, ENGLISH, None, "s", 1)], DOCS)
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert found[100] == "de" and found[101] == "en"


def test_the_whole_pipeline(spark, tmp_path):
    """Made-up texts with near copies, repeated ids and a made-up credential."""
    rng = random.Random(3)
    words = ENGLISH.split() + [f"{a}{b}ing" for a in "bcdfg" for b in ("all", "ell", "ish", "urn")]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(30)]
    rows = [(i // 2, text, "en", "st"[i % 2], len(text)) for i, text in enumerate(texts)]
    rows += [(50 + i, text + " again", None, "s", 1) for i, text in enumerate(texts[:10])]
    rows += [(70, None, "en", "s", 0), (71, "12 34", "en", "s", 5), (None, texts[0], "en", "t", 1)]
    secret = " ".join(rng.choices(words, k=100)) + " password = Zq81mmPw77xx and so on"
    docs = spark.createDataFrame([*rows, (80, secret, "en", "t", 1)], DOCS)

    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.count() == 42 and known.columns == docs.columns
    single = corpus_pipeline.drop_near_duplicates(spark, known, "")
    assert single.count() == 31
    safe = {r.doc_id: r.text for r in corpus_pipeline.redact_secrets(spark, single, "").collect()}
    assert "Zq81mmPw77xx" in secret and "Zq81mmPw77xx" not in safe[80] and "and so on" in safe[80]
    assert corpus_pipeline.mix_sources(spark, single, "").columns == docs.columns

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Which copy stays depends on the order in which the rows are read.
    assert encoded and {r.doc_id for r in encoded} <= {r.doc_id for r in known.collect()} and all(r.restored and r.n_pieces == len(r.ids) > 0 for r in encoded)
