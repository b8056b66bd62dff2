"""Spelling variants: words one edit apart, found by scanning a sorted vocabulary.

An edit inserts, deletes or replaces one letter. For each word asked about, the
sorted list of words is compared letter by letter with a banded edit matrix.
Neighbouring words share their first letters, so a row of the matrix is worked
out once for all words that begin alike, and such a stretch of the list is
skipped as soon as its row holds no distance below two. Many words are looked
up at once, one letter of the list after the other.

The list is cut into shards at sampled words. An edit leaves the first or the
second half of a word as it is, so a word only visits the shards of words that
begin like it, once as written and once with all words reversed.

Words are runs of Latin letters, kept as one byte per letter (Latin-1), whose
order is that of their code points.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.state import settled

WORD = re.compile(rb"[a-z\xC0-\xFF]+")

# Words of a shard on average, words looked up at once, and distinct words that a counting task holds.
SHARD, BLOCK, HELD = 1 << 12, 1 << 12, 1 << 18
# Letters of text cut into words at once.
STRETCH = 1 << 20


def stretches(text: bytes) -> Iterator[bytes]:
    """Cut a long text between words; a single word may be longer than a stretch."""
    start = 0
    while start < len(text):
        end = start + STRETCH
        if end < len(text) and (rest := WORD.match(text, end)):
            end = rest.end()
        yield text[start:end]
        start = end


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all texts: ``word`` (Latin-1 bytes, A-Z as a-z) and ``n``. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()

        def release() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return batch

        for batch in batches:
            for value in batch.column(0):
                # Other characters become question marks, which end a word just as well.
                for part in stretches((value.as_py() or "").encode("latin-1", "replace").lower()):
                    held.update(WORD.findall(part))
                if len(held) > HELD:
                    yield release()
        yield release()

    counts = docs.select(F.col(text).cast("string")).mapInArrow(count, "word binary, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: np.ndarray, width: int) -> np.ndarray:
    """One row of letters for each word, filled up with zeros."""
    return words.astype(f"S{width}").view(np.uint8).reshape(len(words), width)


def one_edit_pairs(listed: np.ndarray, words: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` and in the sorted ``listed`` of all pairs exactly one edit apart that share their first letters.

    ``shared`` says for each word how many letters those are, at least one.
    ``listed`` has no repeats.
    """
    width = max(listed.itemsize, words.itemsize) + 2
    table, asked, lengths = _letters(listed, width), _letters(words, width), np.char.str_len(words)
    # Letters that each listed word shares with the one before it.
    common = np.append(0, (table[1:] != table[:-1]).argmax(axis=1))
    # Searches under way: a word, the stretch of the list that it is compared with, and the matrix row there,
    # which holds the distances of that stretch's first letters to one letter less, as many and one more of the word.
    word = first = last = np.zeros(0, np.int64)
    row = np.zeros((3, 0), np.int8)
    found = []
    for depth in range(int(shared.min()), width):
        if len(new := np.flatnonzero(shared == depth)):
            begin = words[new].astype(f"S{depth}")
            word = np.append(word, new)
            first = np.append(first, np.searchsorted(listed, begin))
            last = np.append(last, np.searchsorted(listed, np.char.ljust(begin, width, b"\xff"), "right"))
            row = np.hstack([row, np.repeat(np.array([[1], [0], [1]], np.int8), len(new), axis=1)])
        elif not len(word) and depth > shared.max():
            break
        # Split each stretch where the next letter changes.
        starts = np.flatnonzero(common <= depth)
        ends = np.append(starts[1:], len(listed))
        low, high = np.searchsorted(starts, first), np.searchsorted(starts, last)
        parent = np.repeat(np.arange(len(word)), high - low)
        child = np.arange(len(parent)) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)
        word, first, last, row = word[parent], starts[child], ends[child], row[:, parent]
        letter = table[first, depth]
        over = lengths[word] - depth
        hit = np.flatnonzero((letter == 0) & (np.abs(over) <= 1))
        hit = hit[row[over[hit] + 1, hit] == 1]
        found.append((word[hit], first[hit]))
        less = np.minimum(row[0] + (letter != asked[word, depth - 1]), row[1] + 1)
        same = np.minimum(np.minimum(row[1] + (letter != asked[word, depth]), row[2] + 1), less + 1)
        more = np.minimum(row[2] + (letter != asked[word, min(depth + 1, width - 1)]), same + 1)
        alive = np.flatnonzero((letter != 0) & (np.minimum(np.minimum(less, same), more) <= 1))
        word, first, last = word[alive], first[alive], last[alive]
        row = np.stack([less[alive], same[alive], more[alive]]).astype(np.int8)
    return np.concatenate([w for w, _ in found]), np.concatenate([e for _, e in found])


class _Shard:
    """A stretch of the sorted vocabulary, kept by length so that one very long word doesn't widen all rows."""

    def __init__(self, backward: bool):
        self.backward, self.words, self.counts, self.tables = backward, [], [], {}

    @staticmethod
    def size_class(length: int) -> int:
        return max(5, (length - 1).bit_length())

    def table(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted words that may be one edit from a word of this class, their counts, and their places in code-point order."""
        if size not in self.tables:
            near = [k for k, w in enumerate(self.words) if size in (self.size_class(len(w) - 1), self.size_class(len(w) + 1))]
            words = np.array([self.words[k] for k in near] or [b"\0"])
            upright = np.array([w[::-1] for w in words.tolist()]) if self.backward else words
            place = np.empty(len(words), np.int64)
            place[np.argsort(upright)] = np.arange(len(words))
            self.tables[size] = words, np.array([self.counts[k] for k in near] or [0]), place
        return self.tables[size]

    def neighbours(self, words: list[bytes]) -> Iterator[tuple[bytes, int, int | None, bytes | None]]:
        """For each word: the word as written, how many are near it here, and the count and text of the most frequent."""
        sizes = np.array([self.size_class(len(w)) for w in words])
        for size in np.unique(sizes):
            asked = np.array([words[k] for k in np.flatnonzero(sizes == size)])
            listed, counts, place = self.table(int(size))
            half = np.char.str_len(asked) // 2
            word, near = one_edit_pairs(listed, asked, np.char.str_len(asked) - half if self.backward else half)
            if self.backward and len(word):
                # Pairs that share their first letters too are found among the words as written.
                heads = [(a[: -k - 1 : -1], b[: -k - 1 : -1]) for a, b, k in zip(asked[word].tolist(), listed[near].tolist(), half[word].tolist())]
                new = np.fromiter((a != b for a, b in heads), bool, len(heads))
                word, near = word[new], near[new]
            order = np.lexsort((place[near], -counts[near], word))
            word, near = word[order], near[order]
            n_near, best = np.bincount(word, minlength=len(asked)), np.searchsorted(word, np.arange(len(asked)))
            for k, text in enumerate(asked.tolist()):
                top = near[best[k]] if n_near[k] else None
                form = None if top is None else bytes(listed[top])
                yield (
                    text[::-1] if self.backward else text, int(n_near[k]),
                    None if top is None else int(counts[top]), form[::-1] if form and self.backward else form,
                )


def near_words(words: DataFrame, shard: int = SHARD) -> DataFrame:
    """Each word of ``words`` (distinct ``word`` as bytes of two letters or more, ``n``) with its near words.

    Adds ``n_near``, how many words are one edit away, and ``form_n`` and
    ``form``, the count and text of the most frequent of them, the first in
    code-point order among equals; null without any.
    """
    # One word in ``shard`` marks where a shard begins, so these are few.
    marks = [bytes(r.word) for r in words.where(F.pmod(F.xxhash64("word"), F.lit(shard)) == 0).select("word").collect()]
    splits = [sorted(marks), sorted(m[::-1] for m in marks)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from bisect import bisect

        for batch in batches:
            rows = []
            for text, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                for backward, cuts in enumerate(splits):
                    word = text[::-1] if backward else text
                    begin = word[: len(word) - len(word) // 2 if backward else len(word) // 2]
                    rows.append((2 * bisect(cuts, word) + backward, False, word, n))
                    last = bisect(cuts, begin + b"\xff" * (len(word) + 2 - len(begin)))
                    rows += [(2 * k + backward, True, word, n) for k in range(bisect(cuts, begin), last + 1)]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.bool_(), pa.binary(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "asks", "word", "n"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, here = None, None
        for batch in batches:
            shards, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((shards[1:] != shards[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                if shards[start] != number:
                    number, here = shards[start], _Shard(bool(shards[start] % 2))
                words, counts = (batch.column(c).slice(start, end - start).to_pylist() for c in ("word", "n"))
                if not asks[start]:
                    here.words += words
                    here.counts += counts
                    continue
                for k in range(0, len(words), BLOCK):
                    found = list(zip(*here.neighbours(words[k : k + BLOCK])))
                    columns = [pa.array(c, t) for c, t in zip(found, (pa.binary(), pa.int64(), pa.int64(), pa.binary()))]
                    yield pa.RecordBatch.from_arrays(columns, ["word", "n_near", "form_n", "form"])

    dealt = words.select("word", "n").mapInArrow(deal, "shard int, asks boolean, word binary, n long")
    # Each task reads a shard's words first, in order, and then looks up the words that visit it.
    dealt = dealt.repartition("shard").sortWithinPartitions("shard", "asks", "word")
    found = dealt.mapInArrow(scan, "word binary, n_near long, form_n long, form binary")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return words.select("word", "n").join(found, "word").select("word", "n", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")


def root_forms(forms: DataFrame) -> DataFrame:
    """Where each ``word`` ends up by following ``form`` to the last: ``word`` and ``root``, for words with a form.

    Forms must not lead in a circle. Each round doubles the steps taken, so a
    chain of a thousand forms takes ten.
    """
    links = settled(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = links.select("word", "root").join(ahead, "root", "left")
        links = settled(moved.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def spelling_forms(docs: DataFrame, text: str = "text", shortest: int = 5, least: int = 3, margin: float = 2.0, shard: int = SHARD) -> DataFrame:
    """Group the words of all texts by spelling: each variant points to a more frequent word one edit away.

    Counts every word of ``shortest`` letters (two or more) that occurs at least
    ``least`` times. Its ``form`` is its most frequent near word, if that occurs
    ``margin`` times (more than once) as often, else null; ``root`` is the last
    form that it leads to, or the word itself. Null and empty texts have no
    words; without any word the result is empty.
    """
    words = settled(count_words(docs, text).where((F.length("word") >= shortest) & (F.col("n") >= least)))
    surer = F.col("form_n") >= margin * F.col("n")
    near = near_words(words, shard).withColumns({"form": F.when(surer, F.col("form")), "form_n": F.when(surer, F.col("form_n"))})
    near = settled(near)
    spelt = lambda c: F.decode(c, "ISO-8859-1")
    return near.join(root_forms(near), "word", "left").select(
        spelt(F.col("word")).alias("word"), "n", "n_near", spelt(F.col("form")).alias("form"), "form_n",
        spelt(F.coalesce("root", "word")).alias("root"),
    )
