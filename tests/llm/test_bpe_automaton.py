"""The automaton against plain merging and against the tokenizer it was compiled from."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from tests.llm.test_packing import TEXTS
from wearcast.llm import bpe_automaton as A
from wearcast.llm.tokens import tokenizer_file


def merged(word, ranks):
    parts = list(word)
    while pairs := [(ranks[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks]:
        _, i = min(pairs)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


def test_random_merge_lists_give_the_same_tokens_as_merging():
    rng = random.Random(1)
    for _ in range(60):
        tokens, merges = list("abc"), []
        while len(merges) < 25:
            pair = (rng.choice(tokens), rng.choice(tokens))
            if "".join(pair) not in tokens and len(merged("".join(pair), {p: i for i, p in enumerate(merges)})) == 2:
                merges.append(pair)
                tokens.append("".join(pair))
        automaton = A.Automaton({t: i for i, t in enumerate(tokens)}, merges)
        ranks = {p: i for i, p in enumerate(merges)}
        for _ in range(150):
            word = "".join(rng.choices("abc", weights=(5, 2, 1), k=rng.randrange(1, 25)))
            assert automaton.decode(automaton.encode(word)) == merged(word, ranks), (word, merges)


def test_documents_equal_the_tokenizer(spark):
    content = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_str(content)
    texts = [*TEXTS, "<|startoftext|>Hello<|endoftext|>", "İstanbul ΟΔΟΣ ǅ é é ½²3", "theeee aaaaaaaaaaa!!!!!! 'll'LL"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in A.encoded_texts(docs, content).collect():
        want = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens) == (" ".join(map(str, want)), len(want)), texts[row.doc_id]
        assert row.decoded == plain.decode(want, skip_special_tokens=False)
