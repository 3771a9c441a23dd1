"""Line and word rules against a plain implementation."""

from __future__ import annotations

import random
import re

from wearcast.llm import line_rules as R


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows: dict = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(8)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_implementation(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t\n", "a", "ä € # <b>\x0bx", "one two three four five six seven eight " * 3, "x " * 5000]
    for _ in range(150):
        texts.append("".join(rng.choice(["a", "b", "cc", "é#"]) + rng.choice([" ", "  ", "\n", "\r\n", "\xa0"]) for _ in range(rng.randrange(120))))
    docs = spark.createDataFrame([(i, t, "h", "w") for i, t in enumerate(texts)], "doc_id long, text string, source string, words string")
    got = {r.doc_id: r for r in R.apply_rules(docs, least=10**6).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        want = plain(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0]) and r.kept == (not r.base_failed)
        assert r.text == text


def test_removes_frequent_lines_of_a_host_and_rejects_depleted_documents(spark):
    body = "the body of a text is long enough to pass the rule on words and has no number at all and every one of its many words is new "
    own = [chr(97 + i // 26) + chr(97 + i % 26) for i in range(40)]
    menu = "Home | News %d | Contact us and many more pages of this site that everyone can see here"
    rows = [(i, f"{menu % i}\n{body}{own[i]}", "a") for i in range(40)]
    rows += [(100 + i, f"{menu % i}\n{menu % 7}\n{menu % 8} \nshort end {i}", "a") for i in range(3)]
    rows += [(200 + i, f"{menu % i}\n{menu % 7}\n{menu % 8}\nshort end {i}", None) for i in range(3)]
    got = {r.doc_id: r for r in R.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].kept and got[i].text == f"{body}{own[i]}" for i in range(40))
    assert all(not got[100 + i].kept and got[100 + i].text == f"short end {i}" for i in range(3))
    assert all(got[200 + i].removed_lines == 0 for i in range(3))
    assert R.apply_rules(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_a_line_of_few_in_a_hundred_documents_is_removed_and_copies_count_once(spark):
    own = [" ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(25)) for i in range(300)]
    rows = [(i, own[i] + ("\nSubscribe to our letter" if i < 25 else ""), "a") for i in range(299)]
    rows += [(1000 + i, own[299], "a") for i in range(30)]
    got = {r.doc_id: r for r in R.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(got) == len(rows) and all(r.kept for r in got.values())
    assert all(got[i].text == own[i] and got[i].removed_lines == (i < 25) for i in range(299))
    assert all(got[1000 + i].removed_lines == 0 for i in range(30))
