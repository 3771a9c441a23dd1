"""Token totals under changes, and licence notices in noisy and misleading lines."""

from __future__ import annotations

import tempfile

from tokenizers import Tokenizer

from wearcast.llm import licences as L
from wearcast.llm.token_totals import TokenTotals
from wearcast.llm.tokens import tokenizer_file


def test_totals_follow_inserts_revisions_and_deletes(spark):
    content = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_str(content)
    kept = TokenTotals(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), content, "v1")
    schema = "doc_id long, source string, lang string, text string, change_no long, deleted boolean, tokens int"
    batches = [
        [(1, "a", "en", "one two", 0, False, 9), (2, "a", None, None, 0, None, 9), (3, "b", "de", "drei", None, False, 9), (None, "a", "en", "x", 0, False, 9)],
        [(1, "a", "en", "one two three", 1, False, 9), (1, "b", "en", "moved to another source", 2, False, 9), (3, "b", "de", None, 1, True, 9), (7, "c", "en", "x", 0, True, 9)],
        [],
        [(3, "b", "de", "wieder da", 0, False, 9), (3, "b", "de", "wieder da", 0, False, 9)],
    ]
    now: dict = {}
    for number, rows in enumerate(batches):
        for _ in range(2):  # the second time changes nothing
            kept.apply(number, spark.createDataFrame(rows, schema))
        for i, source, lang, text, _, deleted, _ in rows:
            now.pop(i, None)
            if not deleted and i is not None:
                now[i] = (source, lang, len(plain.encode(text or "").ids))
        want: dict = {}
        for source, lang, n in now.values():
            documents, tokens = want.get((source, lang, "v1"), (0, 0))
            want[source, lang, "v1"] = documents + 1, tokens + n
        assert {(r.source, r.lang, r.version): (r.documents, r.tokens) for r in kept.totals().collect()} == want


def test_finds_licences_and_nothing_else(spark):
    lines = {"Released under the MIT License.": "MIT", "xx yy zz Licensed under the Apache License, Version 2.0. ww": "Apache-2.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
             "This work is licensed under the GNU General Public License, version 3.": "GPL", "All rights reserved.": "reserved",
             "The driver lost his license near the public library.": None, "Plain words about software and law": None}
    texts = ["\n".join(["some ordinary line here", line]) for line in lines] + [None, "", "word " * 50000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, findings string")
    got = {r.doc_id: [(f.line, f.family) for f in r.findings] for r in L.scan(docs, L.train(docs)).collect()}
    assert got == {i: [(1, f)] if f else [] for i, f in enumerate([*lines.values(), None, None, None])}
    assert L.scan(docs.limit(0), L.train(docs.limit(0))).count() == 0


def test_finds_notices_wrapped_over_lines(spark):
    texts = ["Some words first.\nThis work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License\nand more.",
             "# Licensed under the Apache\n# License, Version\n# 2.0\n\nother text\nAll rights\nreserved", "All rights\n\nreserved seats"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(f.line, f.family) for f in r.findings] for r in L.scan(docs, L.train(docs)).collect()}
    assert got == {0: [(1, "CC-BY-SA")], 1: [(0, "Apache-2.0"), (5, "reserved")], 2: []}
