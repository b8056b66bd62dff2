"""Line-first cleaning: drop lines that aren't prose, then drop documents that lost too much.

A line fails when one of these rules holds:

- navigation: several short entries between separators (``Home | News | About``)
- boilerplate: a short line with a stock phrase (copyright, cookies, log-in, sharing)
- symbols: many of its words carry signs that prose rarely has
- punctuation: it is short and ends without a closing mark, or it shouts
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import mix, slices, text_bytes, window_hashes, word_hashes, word_spans

SYMBOLS = b"#*$%&|<>"
CLOSING = tuple(".!?:;\"')]}…”’»。！？")
SEPARATORS = re.compile(r" [|•·»>/] |\t")
STOCK_PHRASES = re.compile(
    r"all rights reserved|cookie|javascript|terms of (?:use|service)|privacy policy|sign (?:in|up)|log ?in|subscribe"
    r"|click here|read more|share (?:this|on)|lorem ipsum",
    re.IGNORECASE,
)

# Words from which on a line counts as prose though it has no closing mark, or has a stock phrase in it.
SHORT_LINE = 8
# Share of a document's words that its failing lines may hold.
MOST_LOST = 0.4


def line_fault(line: str, words: int) -> str | None:
    """The rule that a line of ``words`` words breaks, or None."""
    line = line.strip()
    if len(SEPARATORS.findall(line)) >= max(3, words // 4):
        return "navigation"
    if words <= 2 * SHORT_LINE and STOCK_PHRASES.search(line):
        return "boilerplate"
    if sum(map(line.count, "#*$%&|<>{}")) > 0.3 * words:
        return "symbols"
    if words < SHORT_LINE and not line.endswith(CLOSING):
        return "punctuation"
    if line.count("!") > max(3, 0.3 * words):
        return "punctuation"
    return None


def _repeated_words(words: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Per text: words inside runs of ``width`` words that the text has more than once."""
    at, hashes = window_hashes(words, counts, width)
    owner = np.repeat(np.arange(len(counts)), counts)
    _, which, times = np.unique(hashes ^ mix(owner[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    depth = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + width, minlength=len(words) + 1)
    return np.bincount(owner[np.cumsum(depth)[:-1] > 0], minlength=len(counts))


def clean_lines(docs: DataFrame, row_id: str = "doc_id", text: str = "text", most_lost: float = MOST_LOST) -> DataFrame:
    """Clean every text line by line and judge what is left.

    Returns one row per row of ``docs``: ``row_id``; ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words
    in runs of eight that the text has twice or more) of the whole text;
    ``base_failed`` (under 20 words, or over 30 % of them repeated);
    ``lost_words`` (in lines that fail a rule); ``clean_text`` (the other
    lines); and ``kept``: the base checks pass and the failing lines held at
    most ``most_lost`` of the words. Null and empty texts have no words and fail.
    Ids may be null or repeat; no other column is read.
    """
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                data, offsets = text_bytes(batch.column("text"))
                starts, ends, counts = word_spans(data, offsets)
                per_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
                in_words = np.zeros(len(data) + 1, np.int32)
                in_words[starts] += 1
                in_words[ends] -= 1
                in_words = np.cumsum(in_words)[:-1] > 0
                chars = per_text(in_words & (data & 0xC0 != 0x80))
                repeated = _repeated_words(word_hashes(data, starts, ends), counts, 8)
                doubles, lost, texts = [], [], []
                for value in batch.column("text").to_pylist():
                    seen, left, again, gone = set(), [], 0, 0
                    for line in (value or "").split("\n"):
                        words = len(line.encode().split())
                        if words:
                            again += line in seen
                            seen.add(line)
                            if line_fault(line, words):
                                gone += words
                                continue
                        left.append(line)
                    doubles.append(again)
                    lost.append(gone)
                    texts.append("\n".join(left))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")]
                    + [pa.array(x, pa.int64()) for x in (counts, chars, per_text(symbol[data]), doubles, repeated, lost)]
                    + [pa.array(texts, pa.string())],
                    ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_words", "clean_text"],
                )

    rows = docs.select(F.col(row_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    judged = rows.mapInArrow(
        judge,
        "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " lost_words long, clean_text string",
    )
    base_failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return judged.withColumnRenamed("id", row_id).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & (F.col("lost_words") <= most_lost * F.col("n_words"))}
    )
