"""Per-text operators against plain versions of the same rules, on texts made up for
these tests."""

import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillpoint.llm import fingerprints, hashing, language, quality_classifier, quality_rules, sentencepiece_codec, token_counts, toxicity

WORDS = "the a river stone Über éclair naïve lamp. 42 x'll don't (so) -- wind\tsail\n\n deep,".split(" ")
ODD = ["", " ", "\n\n", "a", "é", "…", "x" * 9000, "🤗 \x00\x85 ½ ²", "日本語 テスト", "a  b   c ", "<s> </s> <0x0A>", "|", "a|b|c"]


def made_up(n, length=80, seed=1):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randrange(length))) for _ in range(n)] + ODD


def frame(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(rows, schema)


def test_word_hashes_do_not_depend_on_the_batch():
    texts = made_up(50)
    alone = [[int(h) for w in hashing.hashed_words(pa.array([t])) for h in w.word] for t in texts]
    together = [[] for _ in texts]
    for words in hashing.hashed_words(pa.array(["skipped", *texts]).slice(1)):
        for h, of in zip(words.word, words.text, strict=True):
            together[words.first + of].append(int(h))
    assert alone == together
    assert [len(x) for x in alone] == [len(re.findall(r"[a-z0-9\x80-\U0010ffff]+", t.lower())) for t in texts]
    assert list(hashing.hashed_words(pa.array([], pa.string()))) == []


def test_quality_counts_equal_a_plain_count(spark):
    texts = [*made_up(60, 200), "\n".join(["Same line here."] * 5), None]
    rows = quality_rules.quality_report(frame(spark, list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = {}
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i : i + 3]), []).append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_line_rules_remove_menus_and_boilerplate(spark):
    text = "Home | About | Contact\nA full sentence stands here.\nWe use cookies to help.\nno end\n\nAnother one!"
    row = frame(spark, [(1, text), (2, None)]).select(quality_rules.clean_text(F.col("text")).alias("t")).collect()
    assert [r.t for r in row] == ["A full sentence stands here.\n\nAnother one!", None]


def test_wrapped_lines_and_other_scripts_are_running_text(spark):
    """Made-up texts: English wrapped at 60 characters, and sentences with the ends of
    Hindi, Urdu and Thai. A menu of short entries still fails."""
    english = textwrap.fill("The quick brown fox met Anna near Paris and then they both ran over the old bridge. " * 9, 60)
    hindi = "\n".join(["यह एक छोटा वाक्य है और यहाँ समाप्त होता है।"] * 9)
    urdu, thai = "\n".join(["یہ ایک جملہ ہے۔"] * 9), "\n".join(["นี่คือประโยคหนึ่ง"] * 9)
    menu = "\n".join(["Home", "About us", "Products", "Contact"])
    texts = [english, hindi, urdu, thai, menu]
    rows = frame(spark, list(enumerate(texts))).select("doc_id", quality_rules.clean_text(F.col("text")).alias("t")).collect()
    assert {r.doc_id: r.t for r in rows} == dict(enumerate([*texts[:4], ""]))
    lost = quality_rules.quality_report(frame(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id: r.n_lost_words for r in lost} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 5}


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*made_up(60), "end<|endoftext|> of <|endoftext|><|endoftext", None]
    rows = frame(spark, list(enumerate(texts))).select("doc_id", token_counts.token_count("text", path).alias("n")).collect()
    tokenizer = Tokenizer.from_file(path)
    assert {r.doc_id: r.n for r in rows} == {
        i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)
    }


def test_sentencepiece_matches_its_own_library_and_round_trips(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = made_up(60)
    assert sentencepiece_codec.verify_parity(texts, path) == []
    df = frame(spark, [*enumerate(texts), (-1, None), (-2, "marker ▁ itself")])
    rows = df.select("*", sentencepiece_codec.encode("text", path).alias("ids"))
    rows = rows.select("*", sentencepiece_codec.decode("ids", path).alias("back")).collect()
    for r in rows:
        assert r.back == (r.text if r.doc_id != -2 else "marker   itself")
    checked = df.select("doc_id", sentencepiece_codec.encode_and_check("text", path).alias("e")).collect()
    assert {r.doc_id: r.e.restored for r in checked} == {r.doc_id: {-1: None, -2: False}.get(r.doc_id, True) for r in rows}


def test_languages_are_told_apart(spark):
    stems = {"aa": ["lomi", "tera", "sun"], "bb": ["krog", "zwent", "ach"], "cc": ["ñu", "llio", "que"]}
    rng = random.Random(3)
    write = lambda name, n: " ".join("".join(rng.choices(stems[name], k=2)) for _ in range(n))
    known = [(write(name, 40), name) for name in stems for _ in range(20)]
    odd = [(None, "aa"), ("", "bb"), ("123 !", "cc"), ("words", None)]
    profiles = language.learn_profiles(spark.createDataFrame(known + odd, "text string, lang string"))
    unseen = [(write(name, 30), name) for name in stems for _ in range(20)]
    asked = [*unseen, (None, "und"), ("", "und"), ("12 !?", "und")]
    df = spark.createDataFrame(asked, "text string, lang string").withColumn("score", F.lit(1))
    rows = df.select("lang", language.identify_language("text", profiles).alias("found")).collect()
    assert all(r.found.lang == r.lang and 0 <= r.found.score <= 1 for r in rows)
    empty = language.learn_profiles(spark.createDataFrame([], "text string, lang string"))
    assert empty.predict(["some text"])[0] == ["und"]


def test_toxicity_finds_held_out_insults_with_new_endings(spark):
    rng = random.Random(5)
    plain = lambda: rng.choices([f"word{i}" for i in range(300)], k=40)

    def text(toxic):  # "grumph" stands for an insult; made up for this test
        words = plain()
        if toxic:
            words[rng.randrange(40)] = "grumph" + rng.choice("aeiou") + rng.choice("klmn")
        return " ".join(words)

    none = language.LanguageProfiles([], np.empty(0, np.uint64), np.empty((0, 0), np.int64), 10)
    toxic = lambda i: i % 4 == 0 if i < 800 else i % 2 == 0
    rows = [(i, text(toxic(i))) for i in range(900)] + [(900, None), (901, ""), (None, text(True)), (3, text(False))]
    docs = frame(spark, rows).withColumn("toxic", F.lit("other"))
    labels = [(i, int(toxic(i))) for i in range(800)] + [(900, 1), (5000, 1), (None, 1), (850, None), (851, 7)]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    found = toxicity.toxicity_scores(docs, labels, none).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    unseen = [(r.score >= toxicity.THRESHOLD) == toxic(r.doc_id) for r in found if r.doc_id and 800 <= r.doc_id < 900]
    assert len(unseen) == 100 and np.mean(unseen) > 0.95
    assert toxicity.toxicity_scores(docs, labels.limit(0), none).where(F.col("score") >= toxicity.THRESHOLD).count() == 0


def test_the_best_threshold_has_the_best_f1():
    rng = np.random.default_rng(2)
    steps, rows = np.arange(-20, 20), rng.integers(0, 9, 40)
    positives = rng.binomial(rows, 1 / (1 + np.exp(-steps / 4)))

    def f1(at):
        hit = positives[steps >= at].sum()
        return 2 * hit / max(rows[steps >= at].sum() + positives.sum(), 1)

    chosen = toxicity.best_threshold(steps, positives, rows) / toxicity._STEP
    assert f1(chosen) == max(f1(at) for at in steps)


def test_compression_tells_held_out_texts_apart(spark):
    """Made-up texts: good ones are plain words, bad ones shout them."""
    rng = random.Random(6)
    words = ["".join(rng.choices("aeiourstln", k=rng.randrange(2, 9))) for _ in range(200)]
    good = lambda i: i % 5 > 0
    text = lambda i: " ".join(w if good(i) else w.upper() + "!!" for w in rng.choices(words, k=rng.randrange(20, 300)))
    rows = [(i, text(i)) for i in range(900)] + [(900, None), (901, ""), (None, text(1)), (7, text(7))]
    docs = frame(spark, rows).withColumn("quality", F.lit("other"))
    labels = spark.createDataFrame([(i, int(good(i))) for i in range(700)] + [(None, 1), (800, None)], "doc_id bigint, quality int")
    found = quality_classifier.quality_scores(docs, labels).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    unseen = [(r.score >= 0.5) == good(r.doc_id) for r in found if r.doc_id and 700 <= r.doc_id < 900]
    assert len(unseen) == 200 and np.mean(unseen) > 0.97
    assert {r.score for r in quality_classifier.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_size_differences_are_those_of_the_compressor():
    """Against plain compression with the same dictionaries, piece by piece."""
    words = " ".join(f"word{k % 70}" for k in range(900))
    both = quality_classifier.QualityDictionaries(words.encode(), words.upper().encode())
    for text in ("", "word1 word2 word3 word4", words[500:4000].upper(), "é" * 3000):
        data, sizes = text.encode(), []
        for content in (both.good, both.bad):
            compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content), write_content_size=False, write_dict_id=False)
            sizes.append(sum(len(compressor.compress(data[k : k + 1000])) for k in range(0, len(data), 1000)))
        expected = (sizes[0] - sizes[1]) / max(len(data), 1)
        assert both.differences(pa.array([text]))[0] == pytest.approx(expected, abs=0.01)


def test_fingerprints_and_radius_search(spark):
    texts = made_up(30)
    rows = frame(spark, [*enumerate(texts), (-1, None)]).select("text", fingerprints.simhash("text").alias("f")).collect()
    by_text = {r.text: r.f for r in rows}
    assert by_text[None] == by_text[""] and all(re.fullmatch("[0-9a-f]{32}", r.f) for r in rows)

    rng = random.Random(7)
    centres = [rng.getrandbits(128) for _ in range(6)]
    values = {c ^ sum({1 << rng.randrange(128) for _ in range(rng.randrange(12))}) for c in centres for _ in range(12)}
    stored = [f"{v:032x}" for v in values]
    df = spark.createDataFrame([(x,) for x in [*stored, *stored[:5], None]], "fingerprint string")
    distance = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count()
    for radius in (15, 3, 0):
        found = {r.fingerprint: tuple(r)[1:] for r in fingerprints.near_fingerprints(df.limit(40), df, radius).collect()}
        near = {a: [distance(a, b) for b in set(stored) if 0 < distance(a, b) <= radius] for a in {r.fingerprint for r in df.limit(40).collect()} - {None}}
        assert found == {a: (len(d), min(d)) for a, d in near.items() if d}
    assert fingerprints.near_fingerprints(df.limit(0), df).count() == 0
    with pytest.raises(ValueError):
        fingerprints.near_fingerprints(df, df, 16)


def test_a_fingerprint_is_the_vote_of_its_terms():
    """Against a vote counted bit by bit, for texts whose terms do not repeat."""
    for n in (1, 2, 3, 40, 700):
        text = " ".join(f"w{k * 7919 % 10007}" for k in range(n))
        words = next(hashing.hashed_words(pa.array([text])))
        terms, _ = hashing.shingles(words, 2)
        lengths = [len(a) + len(b) for a, b in zip(text.split(), text.split()[1:])] or [len(text)]
        weights = [1 + (x >= 8) + (x >= 14) for x in lengths]
        bits = []
        for half in (terms, hashing.mix(terms + np.uint64(1))):
            for byte in range(8):
                for bit in range(8):
                    place = np.uint64(8 * byte + bit)
                    bits.append(sum(w if (h >> place) & np.uint64(1) else -w for h, w in zip(half, weights)) > 0)
        assert fingerprints._simhash(pa.array([text]))[0].as_py() == np.packbits(bits).tobytes().hex()
