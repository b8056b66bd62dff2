"""The chain of word languages against plain recursions, and its accuracy on texts it hasn't seen."""

from __future__ import annotations

import itertools
import random

import numpy as np

from sluice.llm import word_languages
from sluice.llm.word_languages import find_languages, label_chances, tag_languages, train_languages

# Made-up words: two languages that share letters but not their order.
NORTH = "skov fjeld gren sne blomst skygge kirke snor hvid mark".split()
SOUTH = "casa luna amore vino sole cane gatto piano voce riva".split()


def test_chances_match_all_labellings():
    rng = np.random.default_rng(1)
    scores, follow, begin = rng.normal(size=(11, 3)) * 2, rng.normal(size=(3, 3)), rng.normal(size=3)
    first = np.isin(np.arange(11), [0, 4, 5])
    got, _, _ = label_chances(scores, first, follow, begin)
    for low, high in ((0, 4), (4, 5), (5, 11)):
        want = np.zeros((high - low, 3))
        for labels in itertools.product(range(3), repeat=high - low):
            weight = begin[labels[0]] + sum(follow[a, b] for a, b in zip(labels, labels[1:])) + sum(scores[low + k, x] for k, x in enumerate(labels))
            want[np.arange(high - low), labels] += np.exp(weight)
        assert np.allclose(got[low:high], want / want.sum(axis=1, keepdims=True))


def sentence(rng, words, n):
    return " ".join(rng.choice(words) + rng.choice(["", "en" if words is NORTH else "ia", "."]) for _ in range(n))


def test_languages_of_unseen_and_mixed_texts(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(k, sentence(rng, (NORTH, SOUTH)[k % 2], 30), ("no", "it")[k % 2], 0.5) for k in range(200)]
    docs = spark.createDataFrame(rows + [(None, "x", "it", 0.0), (900, None, "no", 0.0), (901, "sne", None, 0.0)], "doc_id long, text string, lang string, score double")
    model = train_languages(docs)
    assert model.languages == ["it", "no"]
    north, south = sentence(rng, NORTH, 12), sentence(rng, SOUTH, 30)
    mixed = f"¡{north}! 12 {south}"
    odd = [(1, mixed), (2, None), (3, ""), (4, "12 ?! ́"), (5, south.upper()), (6, "日本語 🎉 é"), (7, mixed)]
    out = {r.doc_id: r.language for r in tag_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    spans = [(s.lang, mixed[s.start : s.end]) for s in out[1].spans]
    assert [s[0] for s in spans] == ["no", "it"] and spans[0][1].split()[0] == north.strip(".").split()[0] and out[1] == out[7]
    assert out[1].lang_pred == out[5].lang_pred == "it" and 0.5 < out[1].score < 1
    assert all((out[k].lang_pred, out[k].score, out[k].spans) == ("und", 0.0, []) for k in (2, 3, 4))
    unseen = [(sentence(rng, words, 8), name) for words, name in ((NORTH, "no"), (SOUTH, "it")) for _ in range(100)]
    right = [f["lang_pred"] == name for f, (_, name) in zip(find_languages([t for t, _ in unseen], model).to_pylist(), unseen)]
    assert sum(right) >= 198
    whole = find_languages([mixed], model).to_pylist()
    monkeypatch.setattr(word_languages, "PART", 16)
    assert [(s["lang"], s["start"], s["end"]) for s in find_languages([mixed], model).to_pylist()[0]["spans"]] == [(s["lang"], s["start"], s["end"]) for s in whole[0]["spans"]]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = train_languages(docs)
    assert [r.language.lang_pred for r in tag_languages(docs, model).collect()] == ["und"]
    assert tag_languages(docs.where("false"), model).count() == 0
