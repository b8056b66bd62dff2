"""Spelling forms against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from sluice.llm import spelling
from sluice.llm.spelling import spelling_forms


def one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(longer) - len(shorter) > 1 or a == b:
        return False
    at = next((k for k, (x, y) in enumerate(zip(shorter, longer)) if x != y), len(shorter))
    return longer[at + 1 :] in (shorter[at:], shorter[at + 1 :]) and (len(shorter) < len(longer) or shorter[at + 1 :] == longer[at + 1 :])


def brute_forms(texts, shortest, least):
    ascii_lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(ascii_lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    top = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    forms = {w: t if t and counts[t] >= 2 * counts[w] else None for w, t in top.items()}

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {w: (counts[w], len(near[w]), forms[w], counts.get(forms[w]), root(w)) for w in counts}


def found(frame):
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in frame.collect()}


def test_forms_match_all_pairs_across_shards(spark):
    rng = random.Random(5)
    # Few letters, so that most words have near ones and many repeat a letter; one long shared beginning.
    words = ["".join(rng.choices("abÉéÿ", k=rng.randint(1, 7))) for _ in range(500)]
    words += ["beginning" + "".join(rng.choices("abc", k=3)) for _ in range(60)]
    long_word = "x" * 3000
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(150)] + [None, "", "12 ?! 日本語", f"{long_word} {long_word}a {long_word}é {long_word}"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n long, word string")
    want = brute_forms(texts, 2, 1)
    assert sum(form is not None for _, _, form, _, _ in want.values()) > 50
    assert found(spelling_forms(docs, shortest=2, least=1, shard=40)) == want
    assert found(spelling_forms(docs, shortest=4, least=3)) == brute_forms(texts, 4, 3)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("1 2",)], "text string")
    assert spelling_forms(docs).count() == 0 and spelling_forms(docs.where("false")).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "STRETCH", 4)
    text = b"a bcdefghij  kl mnopq1r"
    assert [w for part in spelling.stretches(text) for w in spelling.WORD.findall(part)] == spelling.WORD.findall(text)
