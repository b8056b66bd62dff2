"""The language of each word in mixed text, by a linear-chain conditional random field.

A word is a run of letters. Its features are its character n-grams, those with
its first or last letters among them (so affixes count apart from the same
letters elsewhere), and the word itself as an entry of a learnt lexicon. The
chain adds how likely one language follows another. Forward and backward
messages then give every word a probability for each language, and a text's
language is the one that covers most of its letters.

Training texts have one language each. So that the chain also learns how
languages follow each other, its training sequences are put together from short
stretches of different texts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import run_hashes, slices

# Letters of the longest n-grams, and bits of a hashed feature.
LONGEST, BITS = 4, 17
# Training texts of each language, characters read from each at a place that its id decides, and training rounds.
SAMPLE, WINDOW, ROUNDS = 200, 1200, 30
# Words of a training stretch on average, and stretches of a training sequence.
STRETCH, JOINED = 12, 8
# Characters whose features are worked out at once.
PART = 1 << 20
RESULT = "struct<lang_pred:string,score:double,spans:array<struct<lang:string,start:int,end:int>>>"


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: 0 if it isn't part of a word, else its lower case; and whether it is a letter (not only a mark)."""
    size = 0x32400
    kinds = [unicodedata.category(chr(c))[0] for c in range(size)]
    lower = np.array([ord(low) if k in "LM" and len(low := chr(c).lower()) == 1 else c * (k in "LM") for c, k in enumerate(kinds)] + [0], np.uint32)
    return lower, np.array([k == "L" for k in kinds] + [False])


@dataclass
class Words:
    """All words of some texts: how many each text has, where they lie in it, and which distinct word each is.

    The distinct words have their features in layers. A layer is one kind of
    feature: hashed features back to back, and how many each distinct word has.
    """

    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    which: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]]


def read_words(texts: list[str]) -> Words:
    lower, letter = _letters()
    # A line feed before and after each text keeps words and n-grams apart.
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n" * LONGEST).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.minimum(codes, len(lower) - 1)
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    known = lower[codes]
    edges = np.flatnonzero(np.diff((known != 0).astype(np.int8))) + 1
    starts, ends = edges[::2], edges[1::2]
    if len(starts):
        # A run of marks alone is no word.
        real = np.add.reduceat(letter[codes], np.column_stack([starts, ends]).ravel())[::2] > 0
        starts, ends = starts[real], ends[real]
    lengths = ends - starts
    at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    whole, first, which = np.unique(run_hashes(known[at].astype(np.uint64) + np.uint64(1), lengths), return_index=True, return_inverse=True)
    begin, end = starts[first], ends[first]
    layers, gram = [(whole >> np.uint64(64 - BITS), np.ones(len(whole), np.int64))], known
    for n in range(2, LONGEST + 1):
        gram = (gram[:-1] ^ (gram[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + known[n - 1 :] * np.uint32(0x9E3779B1)
        # From the gap before the word to the gap after it.
        sizes = np.maximum(end - begin + 3 - n, 0)
        at = np.arange(sizes.sum()) + np.repeat(begin - 1 - np.cumsum(sizes) + sizes, sizes)
        layers.append(((gram[at] * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - BITS), sizes))
    owner = np.searchsorted(begins, starts, "right") - 1
    return Words(np.bincount(owner, minlength=len(texts)), starts - begins[owner], ends - begins[owner], which, layers)


def word_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """The sum of each word's feature weights, for every language."""
    total = np.zeros((len(words.layers[0][1]), weights.shape[1]), np.float32)
    for slots, sizes in words.layers:
        some = np.flatnonzero(sizes)
        if len(some):
            total[some] += np.add.reduceat(weights.take(slots, axis=0), (np.cumsum(sizes) - sizes)[some])
    return total[words.which]


def messages(local: np.ndarray, first: np.ndarray, step: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Forward messages along chains that lie back to back; only the ratios within a message count.

    ``local`` has each word's likelihoods, ``first`` marks where a chain starts,
    ``step`` holds the factors from one label to the next and ``begin`` those of
    a first word. All words are cut into equal blocks that advance side by side:
    first to learn what a block does to any message, then with the message that
    really reaches it.
    """
    n, k = local.shape
    length = max(1, int((n / 4) ** 0.5))
    blocks = -(-n // length)
    padded = np.ones((blocks * length, k))
    padded[:n] = local
    # Place in the block first, so that each step reads one stretch of memory.
    local = np.ascontiguousarray(padded.reshape(blocks, length, k).transpose(1, 0, 2))[:, :, None]
    places = np.flatnonzero(first)
    places = places[np.argsort(places % length, kind="stable")]
    fresh = np.split(places // length, np.searchsorted(places % length, np.arange(1, length)))

    def advance(message: np.ndarray, at: int) -> np.ndarray:
        moved = (message.reshape(-1, k) @ step).reshape(message.shape)
        if len(new := fresh[at]):
            moved[new] = message[new].sum(axis=-1, keepdims=True) * begin
        moved *= local[at]
        if at % 8 == 7:
            moved /= moved.sum(axis=(1, 2), keepdims=True)
        return moved

    effect = np.tile(np.eye(k), (blocks, 1, 1))
    for at in range(length):
        effect = advance(effect, at)
    message = np.empty((blocks, 1, k))
    message[0] = 1 / k
    for b in range(1, blocks):
        reached = message[b - 1] @ effect[b - 1]
        message[b] = reached / reached.sum()
    out = np.empty((length, blocks, k))
    for at in range(length):
        message = advance(message, at)
        out[at] = message[:, 0]
    return out.transpose(1, 0, 2).reshape(-1, k)[:n]


def label_chances(scores: np.ndarray, first: np.ndarray, follow: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's chance of every label, given its whole chain; then the forward and backward messages behind it.

    ``follow`` and ``begin`` are the logarithms of the chain's factors.
    """
    local = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30).astype(float))
    ahead = messages(local, first, np.exp(follow), np.exp(begin))
    last = np.append(first[1:], True)
    back = messages(local[::-1], last[::-1], np.exp(follow).T, np.ones(len(begin)))[::-1]
    chances = ahead * back / local
    return chances / chances.sum(axis=1, keepdims=True), ahead, back


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    follow: np.ndarray
    begin: np.ndarray


def fit(texts: list[str], labels: list[int], languages: list[str], rounds: int = ROUNDS) -> LanguageModel:
    """Maximise the likelihood of the labels by adaptive gradient steps; ``labels`` has each text's place in ``languages``."""
    words, k, rng = read_words(texts), len(languages), np.random.default_rng(0)
    n = len(words.starts)
    truth = np.repeat(np.array(labels), words.counts)
    # Cut all words into stretches, none across texts, and join them in random order.
    cut = rng.random(n) < 1 / STRETCH
    cut[np.cumsum(words.counts)[:-1][np.cumsum(words.counts)[:-1] < n]] = True
    stretch = np.cumsum(cut)
    place = rng.permutation(n + 1)[stretch]
    order = np.argsort(place, kind="stable")
    rank = np.cumsum(np.append(True, place[order][1:] != place[order][:-1])) - 1
    first = np.append(True, rank[1:] // JOINED != rank[:-1] // JOINED)[:n]
    truth, inner = truth[order], np.flatnonzero(~first)
    target = np.eye(k)[truth]
    pairs = np.zeros((k, k))
    np.add.at(pairs, (truth[inner - 1], truth[inner]), 1)
    weights, follow, begin = np.zeros((1 << BITS, k), np.float32), np.zeros((k, k)), np.zeros(k)
    seen = [np.full(p.shape, 1e-6) for p in (weights, follow, begin)]
    for _ in range(rounds):
        chances, ahead, back = label_chances(word_scores(words, weights)[order], first, follow, begin)
        slope = np.zeros_like(weights)
        for label in range(k):
            miss = np.bincount(words.which[order], (target - chances)[:, label])
            for slots, sizes in words.layers:
                slope[:, label] += np.bincount(slots, np.repeat(miss, sizes), minlength=1 << BITS)
        both = ahead[inner - 1, :, None] * np.exp(follow) * back[inner, None, :]
        both = (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        slopes = slope - 0.1 * weights, pairs - both - 0.1 * follow, (target - chances)[first].sum(axis=0) - 0.1 * begin
        for value, change, total in zip((weights, follow, begin), slopes, seen):
            total += change**2
            value += 0.3 * change / np.sqrt(total)
    return LanguageModel(languages, weights, follow, begin)


def train_languages(docs: DataFrame, row_id: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learn the languages of ``lang`` from texts that have one each.

    About ``sample`` texts of each language are read, chosen by a hash of their
    id, and ``WINDOW`` characters of each, so what is gathered stays the same at
    any size of corpus. Null languages, ids and texts are left out; with nothing
    to learn from, every text's language is undetermined.
    """
    known = docs.select(F.col(row_id).alias("id"), F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    shares = {r["lang"]: sample / r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(shares)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros((0, 0)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    start = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1) + 1
    rows = chosen.select("id", "lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text")).orderBy("id").collect()
    return fit([r.text for r in rows], [languages.index(r.lang) for r in rows], languages)


def _parts(texts: list[str]) -> Iterator[list[str]]:
    """The texts, or a single long one cut between words."""
    if len(texts) != 1 or len(texts[0]) <= PART:
        yield texts
        return
    lower, _ = _letters()
    text, start = texts[0], 0
    while start < len(text):
        end = start + PART
        while end < len(text) and lower[min(ord(text[end]), len(lower) - 1)]:
            end += 1
        yield [text[start:end]]
        start = end


def find_languages(texts: list[str], model: LanguageModel) -> pa.StructArray:
    """For each text its language, that language's share of the letters, and the spans of words in one language."""
    counts, starts, ends, scores, shift = np.zeros(len(texts), np.int64), [], [], [], 0
    for part in _parts(texts):
        words = read_words(part)
        counts += words.counts if len(part) == len(texts) else words.counts.sum()
        starts.append(words.starts + shift)
        ends.append(words.ends + shift)
        scores.append(word_scores(words, model.weights))
        shift += len(part[0]) if len(texts) == 1 else 0
    starts, ends, scores = np.concatenate(starts), np.concatenate(ends), np.concatenate(scores)
    if not model.languages:
        counts, starts, ends, scores = counts * 0, starts[:0], ends[:0], scores[:0]
    owner = np.repeat(np.arange(len(texts)), counts)
    names = pa.array([*model.languages, "und"])
    best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
    new, label = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(starts):
        first = np.append(True, owner[1:] != owner[:-1])
        chances, _, _ = label_chances(scores, first, model.follow, model.begin)
        letters = np.column_stack([np.bincount(owner, chances[:, k] * (ends - starts), len(texts)) for k in range(len(model.languages))])
        some = counts > 0
        best[some] = letters[some].argmax(axis=1)
        score[some] = np.minimum(letters[some].max(axis=1) / letters[some].sum(axis=1), 1)
        label = chances.argmax(axis=1)
        new = np.flatnonzero(first | np.append(True, label[1:] != label[:-1]))
    spans = pa.StructArray.from_arrays(
        [names.take(pa.array(label[new])), pa.array(starts[new], pa.int32()), pa.array(ends[np.append(new[1:], len(ends)) - 1] if len(new) else new, pa.int32())],
        ["lang", "start", "end"],
    )
    offsets = np.searchsorted(owner[new], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), spans)], ["lang_pred", "score", "spans"])


def tag_languages(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "language") -> DataFrame:
    """Add column ``out`` with the languages of each whole text, replacing a column of that name.

    It holds ``lang_pred``, the language that covers most letters; ``score``, its
    share of them weighted by certainty, from 0 to 1; and ``spans``, the runs of words in one
    language with their start and end in code points. A text that is null or has
    no letter gets ``und`` (undetermined), 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def tag(texts: pa.Array) -> pa.Array:
        batches = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        found = [find_languages([t or "" for t in b.column("text").to_pylist()], shared.value) for b in batches]
        return pa.concat_arrays(found) if found else find_languages([], shared.value)

    return docs.withColumn(out, tag(F.col(text).cast("string")))
