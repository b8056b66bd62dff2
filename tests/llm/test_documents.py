"""Document operators against plain Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm.chunk_dedup import drop_repeated_passages, extended
from sluice.llm.jaccard_join import band_keys, jaccard_groups, tree_links
from sluice.llm.line_rules import clean_lines
from sluice.llm.packing import binary_lengths, byte_pair_encoder, pack_binary
from sluice.llm.site_lines import drop_site_boilerplate
from sluice.llm.toxicity import score_toxicity, train_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, id string, removed int"


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, and odd rows (null, empty, white space, one long word)."""
    rng = random.Random(5)
    out = {k: prose(rng, rng.randint(3, 150)) for k in range(40)}
    for k in range(40, 70):
        words = list(out[k % 10])
        words[rng.randrange(len(words))] = "changed"
        out[k] = words
    passage = prose(rng, 60)
    for k in range(70, 80):
        out[k] = prose(rng, 30) + passage + prose(rng, 30)
    out = {k: " ".join(w) for k, w in out.items()}
    return out | {80: None, 81: "", 82: " \t\n\x0b", 83: "x" * 50_000, 84: out[3].upper(), 85: "Zoë naïve text", 86: out[3]}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, f"s{k % 2}", "clash", 1) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text: str | None) -> set:
    ascii_lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = WORD.findall((text or "").translate(ascii_lower))
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_jaccard_groups_match_all_pairs(docs, texts):
    sets = {k: shingles(t) for k, t in texts.items()}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert found[86][1] == 3 and found[84][1] == 3


def test_only_similar_sets_share_a_band():
    rng = np.random.default_rng(6)
    draw = lambda n: rng.integers(0, 1 << 63, n).astype(np.uint64)
    frame = draw(40)
    pages = band_keys([np.concatenate([frame, draw(160)]) for _ in range(200)])
    shared = [np.any(pages[a] == pages[b]) for a in range(200) for b in range(a)]
    assert np.mean(shared) < 0.01
    near = [(np.concatenate([both, draw(20)]), np.concatenate([both, draw(20)])) for both in (draw(120) for _ in range(300))]
    assert all(np.any(band_keys([a, b])[0] == band_keys([a, b])[1]) for a, b in near)


def test_tree_links_across_parts():
    rng = np.random.default_rng(1)
    base = np.unique(rng.integers(0, 1 << 60, 200).astype(np.uint64))
    sets = [np.sort(rng.permutation(base)[: rng.integers(100, 200)]) for _ in range(60)]
    parts = rng.integers(0, 2, 60)
    found = tree_links(sets, 75, parts)
    want = np.arange(60)
    for a in range(60):
        for b in range(60):
            both = len(np.intersect1d(sets[a], sets[b]))
            if parts[a] != parts[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                want[want == max(want[a], want[b])] = min(want[a], want[b])
    assert (found == want).all() and len(set(want)) < 60


def test_packing_round_trip(docs, texts):
    import os

    encoder = byte_pair_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = pack_binary(docs, limit=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for k, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids[-1] == 0 and encoder.decode(ids[:-1]) == (text or "")
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert all(r.length & (r.length - 1) == 0 and r.length <= 64 and r.doc_tokens == len(ids) for r in own)


def test_packing_matches_the_tokenizers_library(texts):
    import os

    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = byte_pair_encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    odd = ["don't  stop\r\n\n x", "日本 ½ ١٢٣ 🎉‍", "  ", "\t\ta  b", "I'LL we've 12345!!??", "\x00\x1f́e"]
    for text in [*odd, *(t for t in texts.values() if t)]:
        assert encoder.encode_ordinary(text) == other.encode(text, add_special_tokens=False).ids


def test_binary_lengths():
    assert binary_lengths(2600, 1024) == [1024, 1024, 512, 32, 8]
    assert binary_lengths(1, 1024) == [1]


def test_line_counts_match_plain_python(spark, docs, texts):
    again = " ".join(f"w{k % 9}" for k in range(40))
    more = {200: f"{again}\nx y.\nx y.\n\n x y.", 201: "# $5 | <a>\n" * 3}
    texts = texts | more
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(more.items()), "doc_id long, text string"))
    for r in clean_lines(rows).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_lines_that_are_not_prose_go(spark):
    good = "This line is a plain sentence with quite a few words in it.\nAnother one follows here and ends with a full stop too."
    rows = [(1, f"Home | News | About | Contact\n{good}"), (2, "\n".join(["Home | News | About | Contact"] * 9))]
    found = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].kept and found[1].clean_text == good
    assert not found[2].kept and found[2].lost_words == found[2].n_words


def test_site_boilerplate_goes_and_rare_lines_stay(spark):
    rows = [(k, f"own line {k}\n  Menu \n\nown end {k}", "a") for k in range(20)] + [(50, "Menu\nx", "b"), (51, None, "a"), (52, "Menu\ny", None)]
    out = {r.doc_id: r for r in drop_site_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(out[k].text == f"own line {k}\n\nown end {k}" and out[k].n_dropped_lines == 1 for k in range(20))
    assert out[50].text == "Menu\nx" and out[51].text is None and out[52].text == "Menu\ny" and len(out) == 23


def test_copies_count_as_one_page_of_a_site(spark):
    rng = random.Random(4)
    copied, edited = ("\n".join(" ".join(prose(rng, 15)) for _ in range(8)) for _ in range(2))
    rows = [(k, f"{' '.join(prose(rng, 20))}\nMenu", "a") for k in range(40)] + [(100 + k, copied, "a") for k in range(30)]
    for k in range(30):
        words = edited.split(" ")
        words[rng.randrange(len(words))] = f"changed{k}"
        rows.append((200 + k, " ".join(words), "a"))
    out = {r.doc_id: r.text for r in drop_site_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert out == {k: text.removesuffix("\nMenu") for k, text, _ in rows}


def test_shared_passages_stay_once(docs, texts):
    out = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    assert set(out) == set(texts)
    assert all(out[k].text == texts[k] for k in range(10, 40)) and out[70].text == texts[70]
    passage = texts[70].split()[30:90]
    for k in range(71, 80):
        left = out[k].text.split()
        assert left[:30] == texts[k].split()[:30] and left[-30:] == texts[k].split()[-30:]
        assert len(set(passage) & set(left)) < 30
    assert out[86].text == "" and out[80].text is None and out[81].text == ""
    assert out[86].source == "s0" and out[86].id == "clash"


def test_columns_of_any_name_pass_the_passage_filter(spark):
    passage = " ".join(f"word{k}" for k in range(60))
    rows = [(1, passage, 7, "x"), (2, f"{passage} and more", 8, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id long, _chunks string")
    out = drop_repeated_passages(docs).orderBy("doc_id").collect()
    assert [(r.text.strip(), r._id, r._chunks) for r in out] == [(passage, 7, "x"), ("and more", 8, "y")]


def test_rows_that_share_an_id_pass_the_passage_filter(spark):
    passage = " ".join(f"word{k}" for k in range(60))
    rows = [(1, passage), (2, f"{passage} and more"), (2, "short"), (2, None), (None, passage), (None, None)]
    out = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(out) == 6 and {"short", None, passage} <= {r.text for r in out}


def test_shared_passages_go_to_their_last_word(spark):
    rng = random.Random(6)
    rows, own = [], {}
    for k in range(60):
        passage = prose(rng, 51)
        for row in (k, 100 + k):
            own[row] = [f"a{row}", *prose(rng, 20), f"b{row}"], [f"c{row}", *prose(rng, 20), f"d{row}"]
            rows.append((row, " ".join(own[row][0] + passage + own[row][1])))
    out = {r.doc_id: r.text for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(out[k] == text for k, text in rows if k < 100)
    assert all(out[k].split() == own[k][0] + own[k][1] for k in out if k >= 100)


@pytest.mark.parametrize(
    ("text", "before", "after", "want"),
    [
        ("a b same c d", "x b", " c dd", " b same c"),
        ("b same c", "a bb", " c", " same c"),
        ("b same c", "ab", " cd", " same"),
        ("b same c", "a b", " c d", "b same c"),
        ("é same ü", "è", " ö", " same"),
    ],
)
def test_matches_extend_by_whole_words(text, before, after, want):
    data = text.encode()
    at = data.index(b" same")
    start, end = extended(np.frombuffer(data, np.uint8), at, at + 5, before.encode(), after.encode())
    assert data[start:end].decode() == want


def test_toxicity_on_held_out_texts(spark):
    # Made-up words stand for toxic ones.
    rng = random.Random(2)
    rows = []
    for k in range(600):
        words = prose(rng, rng.randint(5, 200))
        if k % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["zorkful", "Vrekzor", "quazzork"])
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    table = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, toxic int")
    model = train_toxicity(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    scored = score_toxicity(table, model)
    wrong = scored.where("doc_id between 400 and 599").where((F.col("score") >= 0.5) != (F.col("toxic") == 1)).count()
    assert wrong <= 10
    assert all(0 <= r.score < 0.5 for r in scored.where("doc_id >= 1000").collect())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [jaccard_groups(docs), pack_binary(docs), clean_lines(docs), drop_site_boilerplate(docs), drop_repeated_passages(docs)]
    results.append(score_toxicity(docs, train_toxicity(docs, labels)))
    assert [r.count() for r in results] == [0] * 6
