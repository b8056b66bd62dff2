"""The n best ways to cut a text into the pieces of a SentencePiece vocabulary, and the way back.

A segmentation's score is the sum of its pieces' scores. No piece crosses the
start of a word, so a text's lattice falls apart into its words' lattices. A
forward Viterbi pass gives the best score up to every position of a word. With
these as heuristic, a backward A-star search over the same lattice takes
segmentations off its queue in exact order, best first.

Few words of a text need that search. For the others the best segmentation and
the second best score are enough, and one pass with numpy finds these for all
words of many texts at once.
"""

from __future__ import annotations

import functools
import heapq
import math
import os
import re
import struct
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import slices, text_bytes

SPACE = "▁"
# Longer words, in characters, are searched one by one.
LONG_WORD = 40
# Bytes of text whose words are cut at once. The more there are, the fewer words are cut again later.
CUT_BYTES = 1 << 22
# Scores that are closer than this may be of equal segmentations, added up in another order.
SAME_SCORE = 1e-9
# The piece of merge r counts as likely as 1 / (r + MERGE_SHIFT), as word frequencies fall with their rank.
MERGE_SHIFT = 100
LETTER = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]")


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceLattice:
    """A vocabulary's pieces and scores, and the search over them.

    A character without a piece is spelt in UTF-8 bytes, at a score below those
    of the vocabulary's ordinary pieces. So is a ``▁`` that a text itself
    contains, because in a piece it stands for a space. Control pieces, and
    pieces with a space after their first character, are never used.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.bytes = {}
        pieces = {}
        for k in range(len(model)):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                self.bytes[int(piece[3:5], 16)] = k
            elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
                piece = piece.replace(SPACE, " ")
                if " " not in piece[1:] and "\n" not in piece:
                    pieces[piece] = (k, model.get_score(k))
        # Some vocabularies number their pieces by merge, 0, -1, -2 and on, instead of giving log probabilities.
        if all(score == int(score) for _, score in pieces.values()):
            pieces = {piece: (k, -math.log(MERGE_SHIFT - score) if score > -1e8 else score) for piece, (k, score) in pieces.items()}
        # Pieces that are only for emergencies have scores far below the others.
        self.unknown = min(score for _, score in pieces.values() if score > -1e8) - 10.0
        # Every beginning of a piece is in here, so a search knows when to stop.
        self.prefixes = {piece[:n]: None for piece in pieces for n in range(1, len(piece))} | pieces
        marks = [c for c in ".,;:!?" if not any(LETTER.match(a) and b == c for p in pieces for a, b in zip(p, p[1:]))]
        self.marks = re.compile(f"[{''.join(marks)}](?<={LETTER.pattern}.)") if marks else None
        self._number_prefixes()

    def _number_prefixes(self) -> None:
        """The beginnings of pieces as numbered nodes, each reached from a shorter one by a character's number."""
        number = {prefix: k for k, prefix in enumerate(self.prefixes, 1)} | {"": 0}
        letters = sorted({prefix[-1] for prefix in self.prefixes})
        # Characters that are in no piece, those past the end of the table among them, have the number 0.
        self.letters = np.zeros(ord(letters[-1]) + 2, np.int64)
        self.letters[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.width = len(letters) + 1
        steps = np.array([number[prefix[:-1]] * self.width + self.letters[ord(prefix[-1])] for prefix in self.prefixes])
        order = np.argsort(steps)
        self.steps, self.nodes = np.append(steps[order], -1), np.append(order + 1, 0)
        self.node_piece = np.array([-1] + [found[0] if found else -1 for found in self.prefixes.values()], np.int32)
        self.node_score = np.array([0.0] + [found[1] if found else 0.0 for found in self.prefixes.values()])
        self.node_size = np.array([1] + [len(prefix) for prefix in self.prefixes])
        self.first_nodes = np.array([0] + [number[letter] if letter in number else 0 for letter in letters])

    def words(self, text: str) -> list[str]:
        """Cut a text, with a space before it, where no piece can cross.

        That is before a space, around a line feed, and between a letter
        and a mark if the vocabulary never joins the two.
        """
        cut = next(c for c in map(chr, [31, *range(0xE000, 0xF900)]) if c not in text)
        text = f" {text}".replace(" ", f"{cut} ").replace("\n", f"{cut}\n{cut}")
        return (self.marks.sub(rf"{cut}\g<0>", text) if self.marks else text).split(cut)[1:]

    def lattice(self, word: str) -> tuple[list[list[tuple]], list[float]]:
        """Pieces ending at each position of ``word`` as (start, ids, score), and the best score up to it."""
        size, find = len(word), self.prefixes.get
        ending = [[] for _ in range(size + 1)]
        best = [0.0] + [-1e300] * size
        for start in range(size):
            so_far, end, alone = best[start], start + 1, False
            while end <= size:
                found = find(word[start:end], 0)
                if found:
                    score = found[1]
                    ending[end].append((start, found[0], score))
                    if so_far + score > best[end]:
                        best[end] = so_far + score
                    alone = alone or end == start + 1
                elif found == 0:
                    break
                end += 1
            if not alone:
                ids = tuple(self.bytes[b] for b in word[start].encode())
                ending[start + 1].append((start, ids, self.unknown))
                best[start + 1] = max(best[start + 1], so_far + self.unknown)
        return ending, best

    def segmentations(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of ``word`` as (score, ids), best first; of equal scores, any may come first.

        A queued entry's value is exactly the score of its best completion, and
        no two entries share a completion, so those beyond the ``n`` best are
        dropped at once.
        """
        ending, best = self.lattice(word)
        queue, pushed, out = [(best[-1], 0, len(word), 0.0, None)], 0, []
        while queue and n:
            total, _, at, behind, path = queue.pop()
            if at == 0:
                ids = []
                while path:
                    piece, path = path
                    ids += piece if type(piece) is tuple else (piece,)
                out.append((total, ids))
                n -= 1
                continue
            for start, ids, score in ending[at]:
                score += behind
                total = score + best[start]
                if len(queue) >= n:
                    if total <= queue[0][0]:
                        continue
                    del queue[0]
                pushed -= 1
                insort(queue, (total, pushed, start, score, (ids, path)))
        return out

    def best_two(self, words: Iterable[str]) -> dict[str, tuple[float, bytes, float]]:
        """For each word the best score, its packed ids, and how much worse the second best is.

        All words are cut at once, from their ends to their starts. Words that
        are long, have equal best segmentations or need bytes are searched alone.
        """
        words = sorted(filter(None, words), key=len, reverse=True)
        n_long = bisect_left(words, -LONG_WORD, key=lambda w: -len(w))
        alone, words, out = words[:n_long], words[n_long:], {"": (0.0, b"", float("inf"))}
        if words:
            sizes = np.array([len(w) for w in words])
            last = np.cumsum(sizes + 1) - 1
            first = last - sizes
            codes = np.frombuffer(("\n".join(words) + "\n").encode("utf-32-le"), "<u4")
            letters = self.letters[np.minimum(codes, len(self.letters) - 1)]
            letters[last] = 0
            # For each place in a word: the two best scores from there to its end, and the node of the best one's next piece.
            best, second, chosen = np.zeros(len(codes)), np.full(len(codes), -np.inf), np.zeros(len(codes), np.int64)
            for at in range(sizes[0] - 1, -1, -1):
                here = first[: np.searchsorted(-sizes, -at)] + at
                node = self.first_nodes[letters[here]]
                whole = self.node_piece[node] >= 0
                best[here] = np.where(whole, self.node_score[node], self.unknown) + best[here + 1]
                second[here] = np.where(whole, self.node_score[node], self.unknown) + second[here + 1]
                chosen[here] = np.where(whole, node, 0)
                now, node, size = here[node > 0], node[node > 0], 1
                while len(now):
                    step = node * self.width + letters[now + size]
                    found = np.searchsorted(self.steps[:-1], step)
                    known = np.flatnonzero(self.steps[found] == step)
                    now, node, size = now[known], self.nodes[found[known]], size + 1
                    whole = np.flatnonzero(self.node_piece[node] >= 0)
                    start, piece = now[whole], node[whole]
                    score, old = self.node_score[piece], best[start]
                    new = score + best[start + size]
                    second[start] = np.maximum(np.minimum(new, old), np.maximum(second[start], score + second[start + size]))
                    best[start] = np.maximum(new, old)
                    chosen[start] = np.where(new > old, piece, chosen[start])
            used, now = np.zeros(len(codes), bool), first
            used[last] = True
            while len(now):
                used[now] = True
                now = now + self.node_size[chosen[now]]
                now = now[~used[now]]
            used[last] = False
            places = np.flatnonzero(used)
            ids, cuts = self.node_piece[chosen[places]], np.searchsorted(places, first)
            loss = best[first] - second[first]
            unsure = (loss < SAME_SCORE) | np.logical_or.reduceat(ids < 0, cuts)
            data, cuts = ids.astype("<u4").tobytes(), [*(4 * cuts).tolist(), 4 * len(ids)]
            found = zip(best[first].tolist(), map(data.__getitem__, map(slice, cuts, cuts[1:])), loss.tolist())
            out.update(zip(words, found))
            alone += [words[k] for k in np.flatnonzero(unsure)]
        for word in alone:
            (score, ids), *other = self.segmentations(word, 2)
            out[word] = (score, packed(ids), score - other[0][0] if other else float("inf"))
        return out


class TextSegmenter:
    """The n best segmentations of whole texts. The words of one call are remembered up to the end of the next."""

    def __init__(self, lattice: PieceLattice, n: int):
        self.lattice, self.n, self.known = lattice, n, {}

    def __call__(self, text: str) -> list[tuple[float, bytes]]:
        """(score, packed ids) of each segmentation, best first."""
        return next(self.each([text]))

    def each(self, texts: list[str]) -> Iterator[list[tuple[float, bytes]]]:
        """The segmentations of each text in turn; words that the texts share are cut once."""
        texts = [self.lattice.words(text) for text in texts]
        words, known = set().union(*texts), self.known
        self.known = known = {w: known[w] for w in words & known.keys()} | self.lattice.best_two(words - known.keys())
        for words in texts:
            yield self._combined(words, *zip(*map(known.__getitem__, words)))

    def _combined(self, words: list[str], scores, parts, losses) -> list[tuple[float, bytes]]:
        total = sum(scores)
        # The n best differ from the best only in the n - 1 words that lose least by it.
        combined = [(0.0, ())]
        for k in np.argsort(losses, kind="stable")[: self.n - 1].tolist():
            if losses[k] == float("inf"):
                break
            options = [(s - scores[k], ids) for s, ids in self.lattice.segmentations(words[k], self.n)]
            merged = [
                (loss + more, (*changes, (k, ids)) if j else changes)
                for loss, changes in combined
                for j, (more, ids) in enumerate(options)
            ]
            combined = heapq.nlargest(self.n, merged, key=lambda x: x[0])
        out = []
        for loss, changes in combined:
            own = list(parts)
            for k, ids in changes:
                own[k] = packed(ids)
            out.append((total + loss, b"".join(own)))
        return out


@functools.cache
def piece_lattice(model_file: str) -> PieceLattice:
    return PieceLattice(model_file)


@functools.cache
def text_segmenter(model_file: str, n: int) -> TextSegmenter:
    return TextSegmenter(piece_lattice(model_file), n)


@functools.cache
def piece_spelling(model_file: str) -> pa.Array:
    """The bytes that each piece stands for; none for control pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    spelling = [b""] * len(model)
    for k in range(len(model)):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            spelling[k] = bytes([int(piece[3:5], 16)])
        elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
            spelling[k] = piece.replace(SPACE, " ").encode()
    return pa.array(spelling, pa.binary())


def _model_file(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_nbest(docs: DataFrame, n: int = 3, model_file: str | None = None, row_id: str = "doc_id", text: str = "text",
                 also: dict[str, Callable[[pa.Array, str], pa.Array]] | None = None) -> DataFrame:
    """The ``n`` best segmentations of every whole text.

    ``model_file`` (default: ``piece_bpe_32k.model`` in the folder
    ``TOKENIZER_DIR``) is read on the executors. One row per segmentation:
    ``row_id``, ``rank`` from 1, ``score``, ``n_pieces``, and ``ids`` as
    little-endian unsigned 32-bit numbers. A text with fewer segmentations has
    fewer rows. Null and empty texts are a single space piece, which stands
    before every text. Ids may be null or repeat; no other column is read.

    ``also`` names further text columns and the functions that make them of
    ``ids`` and the model file, as in ``{"decoded": decode_pieces}``. They run
    in the same pass, so the ids aren't sent to a second Python worker.
    """
    model_file, also = _model_file(model_file), also or {}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = text_segmenter(model_file, n)
        for whole in batches:
            for batch in slices(whole, "text", CUT_BYTES):
                found = list(segment.each([t or "" for t in batch.column("text").to_pylist()]))
                rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
                ids = pa.array([ids for f in found for _, ids in f], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(rows)),
                        pa.array([k + 1 for f in found for k in range(len(f))], pa.int32()),
                        pa.array([score for f in found for score, _ in f], pa.float64()),
                        ids,
                        *[make(ids, model_file) for make in also.values()],
                    ],
                    ["id", "rank", "score", "ids", *also],
                )

    rows = docs.select(F.col(row_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    found = rows.mapInArrow(encode, ", ".join(["id long, rank int, score double, ids binary", *[f"`{name}` string" for name in also]]))
    n_pieces = (F.octet_length("ids") / 4).cast("long").alias("n_pieces")
    return found.select(F.col("id").alias(row_id), "rank", "score", n_pieces, "ids", *also)


def decode_pieces(ids: Column | pa.Array, model_file: str | None = None) -> Column | pa.Array:
    """The text that each row of piece ids (as ``encode_nbest`` returns them) spells; null for null.

    A column gives a column, and an Arrow array, inside a task, an array.
    """
    model_file = _model_file(model_file)
    if isinstance(ids, pa.Array):
        return _spelt(ids, model_file)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return _spelt(rows, model_file)

    return decode(ids)


def _spelt(rows: pa.Array, model_file: str) -> pa.Array:
    spelling = piece_spelling(model_file)
    # All texts grow in one buffer, as a copy of them would take a worker much memory.
    texts, ends = bytearray(), [0]
    for batch in slices(pa.RecordBatch.from_arrays([rows], ["ids"]), "ids"):
        data, places = text_bytes(batch.column("ids"))
        pieces = spelling.take(pa.array(np.frombuffer(data, "<u4")))
        for spelt in pc.binary_join(pa.ListArray.from_arrays((places // 4).astype(np.int32), pieces), b"").to_pylist():
            # Without the space that stands before every text.
            texts += spelt[1:].decode("utf-8", "replace").encode()
            ends.append(len(texts))
    valid = rows.is_valid().cast(pa.int8()).cast(pa.bool_()).buffers()[1]
    return pa.StringArray.from_buffers(len(rows), pa.py_buffer(np.array(ends, np.int32)), pa.py_buffer(texts), valid)
