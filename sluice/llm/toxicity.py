"""A linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

A text's features are the n-grams it contains, hashed to ``2 ** BITS`` numbers.
Each counts with the logarithm of how much more often toxic texts contain it
than others, and a logistic regression weighs these values. Only the
``FEATURES`` n-grams that tell the classes apart most surely take part, so a few
toxic words show in a text of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.state import settled
from sluice.llm.words import series, slices

BITS, SHORTEST, LONGEST = 18, 3, 6
FEATURES = 1024
# Labelled texts of each class to learn from at most; a class with more is sampled by a hash of the id.
SAMPLE = 4000


def ngram_slots(texts: list[str | None], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as (text number, hashed n-gram), sorted; letters count as lower case.

    With ``wanted``, a flag for each hash value, only those flagged.
    """
    texts = [(t or "").lower() for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    found = []
    gram = codes * np.uint32(0x9E3779B1)
    for n in range(2, LONGEST + 1):
        gram = (gram[:-1] ^ (gram[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[n - 1 :]
        if n >= SHORTEST:
            slots = (gram * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - BITS)
            at = np.arange(len(slots)) if wanted is None else np.flatnonzero(wanted[slots])
            owner = np.searchsorted(ends, at, "right")
            inside = at + n <= ends[owner] if len(at) else at.astype(bool)
            found.append((owner[inside].astype(np.int64) << BITS) | slots[at[inside]])
    keys = np.unique(np.concatenate(found))
    return keys >> BITS, keys & ((1 << BITS) - 1)


@dataclass
class ToxicityModel:
    """Hashed n-grams with their weights (ratio times coefficient), and the score of a text without any."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _fit(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, ratios: np.ndarray, odds: float, penalty: float = 1.0):
    """Logistic regression by Newton steps on present features times ratios; ``odds`` of label 1 outside the sample."""
    x = np.zeros((len(labels), len(ratios) + 1))
    x[rows, columns] = ratios[columns]
    x[:, -1] = 1
    beta, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (labels - p) - ridge * beta)
        beta += step
        if np.abs(step).max() < 1e-4:
            break
    positive = labels.sum()
    return beta[:-1] * ratios, beta[-1] + np.log(odds) - np.log(positive / (len(labels) - positive))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, row_id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE
) -> ToxicityModel:
    """Learn from the rows of ``labels`` (``row_id``, ``label`` 0 or 1) whose texts ``docs`` has.

    At most ``sample`` texts of each class are read, so what is gathered stays
    the same at any size of corpus; the classes' true shares set the bias. Null
    labels and ids are left out. With no text of one class, the model scores
    every text by the other class's share.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(row_id).isNotNull())
    known = known.groupBy(F.col(row_id).cast("long").alias("id")).agg(F.max(label).cast("int").alias("label"))
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    odds = (shares.get(1, 0) + 0.5) / (shares.get(0, 0) + 0.5)
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(sample) for k in (0, 1)]
    # At most 2 * sample ids.
    ids = F.broadcast(chosen[0].union(chosen[1]))
    rows = docs.select(F.col(row_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    texts = settled(rows.join(ids, "id").select("text", "label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BITS), np.int64)
        for whole in batches:
            for batch in slices(whole, "text"):
                owner, slots = ngram_slots(batch.column("text").to_pylist())
                toxic = batch.column("label").to_numpy()[owner] == 1
                totals[0] += np.bincount(slots[~toxic], minlength=1 << BITS)
                totals[1] += np.bincount(slots[toxic], minlength=1 << BITS)
        some = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[0, some]), pa.array(totals[1, some])], ["slot", "clean", "toxic"])

    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(odds)))
    counts = texts.mapInArrow(count, "slot long, clean long, toxic long").groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = F.log((F.col("toxic") + 1) / F.lit(sizes[1] + 2)) - F.log((F.col("clean") + 1) / F.lit(sizes[0] + 2))
    sureness = F.abs("ratio") / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    best = counts.withColumn("ratio", ratio).orderBy(sureness.desc(), "slot").limit(FEATURES).toPandas()
    best = best.sort_values("slot")
    slots, ratios = best["slot"].to_numpy(), best["ratio"].to_numpy()
    wanted = np.zeros(1 << BITS, bool)
    wanted[slots] = True

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                owner, found = ngram_slots(batch.column("text").to_pylist(), wanted)
                cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
                columns = pa.ListArray.from_arrays(cuts, np.searchsorted(slots, found).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("label"), columns], ["label", "columns"])

    examples = texts.mapInArrow(features, "label int, columns array<int>").toPandas()
    rows_at = np.repeat(np.arange(len(examples)), examples["columns"].map(len))
    weights, bias = _fit(rows_at, np.concatenate(examples["columns"]).astype(int), examples["label"].to_numpy(float), ratios, odds)
    return ToxicityModel(slots, weights, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``, replacing a column of that name: how likely each whole text is toxic, from 0 to 1. Null and empty texts get the bias alone."""
    wanted = np.zeros(1 << BITS, bool)
    wanted[model.slots] = True
    weights = np.zeros(1 << BITS)
    weights[model.slots] = model.weights
    model_bias = model.bias

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for batch in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            owner, slots = ngram_slots(batch.column("text").to_pylist(), wanted)
            sums = np.bincount(owner, weights[slots], minlength=batch.num_rows) + model_bias
            out.append(1 / (1 + np.exp(-np.clip(sums, -30, 30))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn(out, score(F.col(text).cast("string")))
