"""Language identification: held-out accuracy, unseen words and odd texts."""

from __future__ import annotations

import math
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wearcast.llm import language_id as LI
from wearcast.session import read_table


def test_held_out_accuracy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = LI.predicted_languages(spark, data_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    row = (got.where("held_out").join(docs, "doc_id").where("lang IS NOT NULL")
           .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")).alias("right"), F.count("*").alias("n")).first())
    assert row.n > 200 and row.right > 0.98
    assert got.count() == docs.count()


def test_unseen_words_fall_back_to_n_grams_and_odd_texts_have_a_result(spark):
    rows = [("the thing and the other thing", "en"), ("der hund und die katze schlafen", "de"), (None, "de"), ("x", None)]
    model = LI.train(spark.createDataFrame(rows, "text string, lang string"))
    texts = ["other things", "katzen hunde", None, "", "12 + 3", "ÜBER", "你好", "zzzz", "thing " * 20000]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r.doc_id: (r.lang_pred, r.score) for r in LI.identify(docs, model).collect()}
    assert [got[i][0] for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert all(got[i][0] in ("en", "de") for i in range(5, 9)) and got[8][0] == "en"
    assert all(0 <= s <= 1 for _, s in got.values())
    assert LI.identify(docs, LI.train(spark.createDataFrame([], "text string, lang string"))).where("lang_pred = 'und'").count() == 9
    assert LI.identify(docs.limit(0), model).count() == 0


def test_equals_a_plain_word_first_backoff(spark):
    seen = [("the cat and the dog ran", "en"), ("a dog and a Cat", "en"), ("der hund und die katze", "de"), ("die Straße über dem Fluß", "de")]
    texts = ["the catty dogs", "hunde straßen", "xqj cat", "Über die", "katze " * 50 + "zebra", "żółć", "ddd aaa"]

    counts: dict = {}

    def words(text):
        return "".join(c if c.isalpha() or ord(c) > 127 else " " for c in text.lower()).split()

    def grams(word, n):
        padded = b" " + word.encode() + b" "
        return [g for i in range(len(padded) - n + 1) if (g := padded[i: i + n]) != b" "]

    def add(kind, key, lang):
        counts.setdefault(kind, {}).setdefault(key, {"en": 0, "de": 0})[lang] += 1

    for text, lang in seen:
        for word in words(text):
            add(0, word, lang)
            for n in range(1, 7):
                for gram in grams(word, n):
                    add(n, gram, lang)

    def value(kind, key, lang):
        table = counts[kind]
        return math.log((table[key][lang] + 0.1) / (sum(c[lang] for c in table.values()) + 0.1 * len(table)))

    def word_value(word, lang):
        if word in counts[0]:
            return value(0, word, lang)
        for n in range(6, 0, -1):
            known = [g for g in grams(word, n) if g in counts[n]]
            if known:
                return sum(value(n, g, lang) for g in known) / len(known)
        return 0.0

    model = LI.train(spark.createDataFrame(seen, "text string, lang string"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for frequent in (0, 4, 1000):
        got = {r.doc_id: r for r in LI.identify(docs, model, frequent).collect()}
        for i, text in enumerate(texts):
            en, de = (sum(word_value(w, lang) for w in words(text)) for lang in ("en", "de"))
            assert got[i].score == pytest.approx(1 / (1 + math.exp(-abs(en - de))), abs=1e-4), text
            assert got[i].lang_pred == ("en" if en > de else "de") or abs(en - de) < 1e-6


def test_white_space_beyond_ascii_parts_words():
    text = "über die　brücke â\u0085e 日本 ã "
    _, letters, at, _, _, words = LI.distinct_words(pa.array([text, " ", None]))
    assert {letters[a:b].tobytes().decode() for a, b in zip(at, at[1:])} == set(text.split())
    assert words.tolist() == [0, 7, 7, 7]
