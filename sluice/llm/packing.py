"""Token sequences for training in which no sequence holds parts of two documents.

Each document's tokens are cut into pieces whose lengths are powers of two, the
longest first: 2,600 tokens with a limit of 1,024 become 1024, 1024, 512, 32
and 8. A piece is a sequence by itself, so nothing is padded and attention
never crosses documents. Batches are made from one bucket of equal lengths.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import slices

# How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def byte_pair_encoder(ranks_file: str):
    """The encoder of a byte-level vocabulary; a special token's string in a text is ordinary text to it."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_file, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def binary_lengths(n: int, limit: int) -> list[int]:
    """The powers of two up to ``limit`` that add up to ``n``, longest first."""
    rest = n % limit
    return [limit] * (n // limit) + [1 << k for k in range(limit.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_binary(
    docs: DataFrame,
    ranks_file: str | None = None,
    row_id: str = "doc_id",
    text: str = "text",
    limit: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Cut every document into sequences of a power of two of tokens.

    ``ranks_file`` is the vocabulary as base64 tokens with their ranks
    (default: ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``), read
    on the executors. ``end_id`` is put after each document. ``limit`` is a
    power of two. One row per sequence:

    - ``row_id``; ``start``: tokens of the document before this piece
    - ``length``: tokens in it, which names its bucket
    - ``ids``: the tokens, as little-endian unsigned 32-bit numbers
    - ``doc_tokens``: tokens of the whole document
    - ``sequence_id``: a number no other sequence has; ``offset``: always 0

    Null and empty texts are one sequence with only ``end_id``. Rows with a
    null or repeated id are packed like any other, and no other column is read.
    Nothing is shuffled: each document is cut where it is read.
    """
    if limit < 1 or limit & (limit - 1):
        raise ValueError("limit must be a power of two")
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(ranks_file).encode_ordinary
        for whole in batches:
            for batch in slices(whole, "text"):
                starts, lengths, pieces, totals, rows = [], [], [], [], []
                for row, value in enumerate(batch.column("text").to_pylist()):
                    ids = encode(value or "")
                    ids.append(end_id)
                    data, at = np.array(ids, "<u4").tobytes(), 0
                    for length in binary_lengths(len(ids), limit):
                        starts.append(at)
                        lengths.append(length)
                        pieces.append(data[4 * at : 4 * (at + length)])
                        at += length
                        rows.append(row)
                        totals.append(len(ids))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(rows, pa.int64())),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(pieces, pa.binary()),
                        pa.array(totals, pa.int64()),
                    ],
                    ["id", "start", "length", "ids", "doc_tokens"],
                )

    rows = docs.select(F.col(row_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    pieces = rows.mapInArrow(pack, "id long, start long, length long, ids binary, doc_tokens long")
    return pieces.select(
        F.col("id").alias(row_id),
        "start",
        "length",
        "ids",
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
