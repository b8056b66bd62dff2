"""Passages that documents share, removed from all but one of them.

Texts are cut where a rolling hash of the last 16 bytes says so, never at fixed
places, so equal passages are cut alike wherever they stand and an insertion
moves only the cuts beside it. Chunks are compared by digest. A passage seldom
begins and ends at a cut, so each match is then extended word by word against
the text around the same chunk in the document that owns it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.state import settled
from sluice.llm.words import SPACE, byte_codes, run_hashes, series, slices, text_bytes

WINDOW = 16
GEAR = (series(256, 21) >> np.uint64(40)).astype(np.uint16)

# One in this many word ends is a cut.
CUT_EVERY = 5
# A run of repeated chunks shorter than this many characters stays: phrases and names repeat by chance.
LEAST_CHARS = 80
# Matches are extended from chunks of at least this many bytes; most shorter ones are common phrases, owned by unrelated texts.
SOLID_BYTES = 20
# Keys over which the matches of a very common chunk are dealt.
HOT_PARTS = 64


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks start in texts that lie back to back, and how many each text has.

    The gear hash of a position is ``sum(GEAR[byte] << age)`` over the last 16
    bytes, built by doubling the window. A chunk ends at the end of a word
    whose hash falls in the lowest ``1 / CUT_EVERY`` of its range.
    """
    gear = GEAR[data]
    for width in (1, 2, 4, 8):
        older = gear[:-width] << np.uint16(width)
        gear = gear.copy()
        gear[width:] += older
    word_ends = np.flatnonzero(~SPACE[data[:-1]] & SPACE[data[1:]]) if len(data) else np.zeros(0, np.int64)
    cuts = word_ends[gear[word_ends] < 65536 // CUT_EVERY] + 1
    owner = np.searchsorted(offsets, cuts, "right") - 1
    # Before that, the window would reach into the text before.
    cuts = cuts[cuts - offsets[owner] >= WINDOW]
    starts = np.union1d(cuts, offsets[:-1][np.diff(offsets) > 0])
    return starts, np.diff(np.searchsorted(starts, offsets))


def _chunk_digests(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A digest of each chunk, odd if the chunk has ``SOLID_BYTES``."""
    lengths = np.diff(np.append(starts, len(data)))
    hashes = run_hashes(byte_codes(data), lengths)
    return (hashes & ~np.uint64(1) | (lengths >= SOLID_BYTES).astype(np.uint64)).view(np.int64)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, counts = chunk_starts(data, offsets)
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), _chunk_digests(data, starts))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "digests"])


def _lists(rows: np.ndarray, size: int, **fields: np.ndarray) -> pa.ListArray:
    """One list of structs for each of ``size`` rows; ``rows`` says, in order, whose each element is."""
    offsets = np.searchsorted(rows, np.arange(size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(x) for x in fields.values()], list(fields)))


def _matched_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated chunks of each row as runs, with the two outermost solid chunks on both sides of each run.

    The second is for when the first is a chance match.
    """
    for batch in batches:
        found = batch.column("found")
        flat, size = found.flatten(), batch.num_rows
        row = np.repeat(np.arange(size), pc.list_value_length(found).to_numpy(zero_copy_only=False))
        chunk, digest, first = (pc.struct_field(flat, x).to_numpy(zero_copy_only=False) for x in ("chunk", "digest", "first"))
        # Sorted, and each chunk once: rows that share an id also share its chunk numbers.
        places = np.unique(row * (1 << 32) + chunk, return_index=True)[1]
        row, chunk, digest, first = row[places], chunk[places], digest[places], first[places]
        begins = np.append(True, (np.diff(chunk) != 1) | (np.diff(row) != 0))[: len(row)]
        low = np.flatnonzero(begins)
        runs = _lists(row[low], size, start=chunk[low], end=chunk[np.append(low[1:], len(row))[: len(low)] - 1])
        solid = np.flatnonzero(digest & 1)
        run, place = np.cumsum(begins)[solid], np.arange(len(solid))
        edge = (place - np.searchsorted(run, run) < 2) | (np.searchsorted(run, run, "right") - place <= 2)
        k = solid[edge]
        outer = _lists(row[k], size, chunk=chunk[k], digest=digest[k], first=first[k])
        yield pa.RecordBatch.from_arrays([batch.column("id"), runs, outer], ["id", "runs", "outer"])


def _surroundings(text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text on both sides of each wanted chunk, up to and with the second solid chunk.

    If a passage went on beyond that, those chunks would match by themselves.
    A chunk that a text repeats is taken at its first and last place. ``text``
    is the field of column ``row`` with the document's text.
    """

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.struct_field(batch.column("row"), text)
            for k, wanted in enumerate(batch.column("wanted")):
                found = _around_chunks((texts[k].as_py() or "").encode(), np.array(wanted.as_py()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.binary(), pa.binary()))], ["digest", "before", "after"]
                )

    return around


def _around_chunks(text: bytes, wanted: np.ndarray) -> tuple[list[int], list[bytes], list[bytes]]:
    data = np.frombuffer(text, np.uint8)
    starts, _ = chunk_starts(data, np.array([0, len(data)]))
    digests, edges = _chunk_digests(data, starts), np.append(starts, len(data))
    solid = np.flatnonzero(digests & 1)
    found = [], [], []
    for digest in wanted:
        places = np.flatnonzero(digests == digest)
        for k in {*places[:1].tolist(), *places[-1:].tolist()}:
            at = int(np.searchsorted(solid, k))
            low = edges[solid[at - 2]] if at >= 2 else 0
            high = edges[solid[at + 2] + 1] if at + 2 < len(solid) else len(data)
            for column, value in zip(found, (int(digest), text[low : edges[k]], text[edges[k + 1] : high])):
                column.append(value)
    return found


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many bytes are equal from the start."""
    n = min(len(a), len(b))
    other = np.flatnonzero(a[:n] != b[:n])
    return int(other[0]) if len(other) else n


def extended(data: np.ndarray, start: int, end: int, before: bytes, after: bytes) -> tuple[int, int]:
    """The range ``start`` to ``end`` with the whole words on both sides that ``before`` and ``after`` hold too."""
    ends = lambda x, k: k >= len(x) or SPACE[x[k]]
    left, other = data[:start][::-1], np.frombuffer(before, np.uint8)[::-1]
    n = _common(left, other)
    if not (ends(left, n) and ends(other, n)):
        while n and not SPACE[left[n - 1]]:
            n -= 1
    right, other = data[end:], np.frombuffer(after, np.uint8)
    m = _common(right, other)
    while m and not (ends(right, m) and ends(other, m)):
        m -= 1
    return start - n, end + m


def repeated_spans(text: bytes, runs: list[dict], around: list[dict], least: int) -> list[tuple[int, int]]:
    """Byte ranges of ``text`` that repeat, without those under ``least`` characters.

    ``runs`` are the first and last numbers of neighbouring repeated chunks
    (``start``, ``end``), and ``around`` has the text ``before`` and ``after``
    some of these chunks (``chunk``) in their owners.
    """
    data = np.frombuffer(text, np.uint8)
    starts, _ = chunk_starts(data, np.array([0, len(data)]))
    edges = np.append(starts, len(data))
    enough = lambda span: (data[span[0] : span[1]] & 0xC0 != 0x80).sum() >= least
    spans = [(int(edges[run["start"]]), int(edges[run["end"] + 1])) for run in runs if run["end"] < len(starts)]
    matches = [
        extended(data, int(edges[x["chunk"]]), int(edges[x["chunk"] + 1]), x["before"], x["after"])
        for x in around
        if x["chunk"] < len(starts)
    ]
    long = [span for span in spans if enough(span)]
    # Beside a run that is long enough, shorter matches that reach over its edge count too.
    long += [m for m in matches if enough(m) or any(m[0] < b and a < m[1] for a, b in long)]
    merged: list[tuple[int, int]] = []
    for a, b in sorted(long):
        if merged and a <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(b, merged[-1][1])
        else:
            merged.append((a, b))
    return merged


def drop_repeated_passages(docs: DataFrame, row_id: str = "doc_id", text: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """Remove passages that a document with a smaller id holds too.

    A passage has at least ``least_chars`` characters and goes as far as whole
    words are equal. It is found by a chunk that lies inside it, so the shortest
    ones can be missed.
    Returns all rows and columns of ``docs`` with shortened texts, and
    ``removed``: the passages' places in the old text as ``start`` and ``end``
    in bytes of UTF-8 (empty where nothing was removed). What repeats only
    inside one document stays. Null and empty texts, and rows without an id,
    are returned as they are. Ids are to be unique; rows that repeat one are
    treated as one document's parts, and keep their copies.
    """
    rows = docs.where(F.col(text) != "").select(F.col(row_id).cast("long").alias("id"), F.col(text).alias("text"))
    chunks = (
        rows.where("id is not null")
        .mapInArrow(_digests, "id long, digests array<long>")
        .select("id", F.posexplode("digests").alias("chunk", "digest"))
    )
    owners = settled(
        chunks.groupBy("digest")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
        .where("first < last")
        .drop("last")
    )
    # Fewer than HOT_PARTS chunks can each have over one in HOT_PARTS of all matches: these are dealt over as many keys.
    matches = owners.agg(F.sum("n").alias("all"))
    hot = owners.join(F.broadcast(matches), F.col("n") * HOT_PARTS > F.col("all")).select("digest", F.lit(HOT_PARTS).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    key = F.when(F.col("parts").isNull(), F.col("digest")).otherwise(F.xxhash64("digest", "part")).alias("key")
    dealt = owners.join(F.broadcast(hot), "digest", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    found = (
        chunks.join(F.broadcast(hot), "digest", "left")
        .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
        .select("id", "chunk", key)
        .join(dealt.select(key, "digest", "first"), "key")
        .where("id > first")
        .groupBy("id")
        .agg(F.collect_list(F.struct("chunk", "digest", "first")).alias("found"))
    )
    repeats = settled(
        found.mapInArrow(
            _matched_runs, "id long, runs array<struct<start:int,end:int>>, outer array<struct<chunk:int,digest:long,first:long>>"
        )
    ).withColumn("_id", F.col("id").cast("string"))
    outer = repeats.select("_id", F.inline("outer"))
    wanted = outer.groupBy("first").agg(F.collect_set("digest").alias("wanted"))
    # Both joins with the documents take the same columns by the same key, which is never null: so Spark shuffles the texts
    # once and reads them twice. One column holds the whole row, so that no column of the documents can clash.
    placed = docs.select(F.coalesce(F.col(row_id).cast("long").cast("string"), F.lit("")).alias("_id"), F.struct(*docs.columns).alias("row"))
    owned = placed.join(wanted.select(F.col("first").cast("string").alias("_id"), "wanted"), "_id")
    around = outer.join(owned.mapInArrow(_surroundings(text), "digest long, before binary, after binary"), "digest")
    around = around.groupBy("_id").agg(F.collect_list(F.struct("chunk", "before", "after")).alias("_around"))
    repeats = repeats.join(around, "_id", "left").select("_id", F.col("runs").alias("_runs"), "_around")

    @F.pandas_udf("text string, removed array<struct<start:long,end:long>>")
    def cut(texts: pd.Series, runs: pd.Series, around: pd.Series) -> pd.DataFrame:
        out = []
        for value, which, beside in zip(texts, runs, around):
            if which is None or value is None:
                out.append((None, None))
                continue
            data = value.encode()
            spans = repeated_spans(data, which, [] if beside is None else beside, least_chars)
            edges = [0, *(x for span in spans for x in span), len(data)]
            left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((left.decode(), [{"start": a, "end": b} for a, b in spans]))
        return pd.DataFrame(out, columns=["text", "removed"])

    joined = placed.join(repeats, "_id", "left")
    affected = F.when(F.col("_runs").isNotNull(), F.col("row")[text])
    kept = [F.coalesce("_cut.text", F.col("row")[c]).alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != "removed"]
    return (
        joined.withColumn("_cut", cut(affected, F.col("_runs"), F.col("_around")))
        .select(*kept, F.coalesce("_cut.removed", F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)")).alias("removed"))
    )
