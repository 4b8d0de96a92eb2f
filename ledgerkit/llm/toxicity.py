"""Toxicity scores of texts from a linear classifier over character n-grams.

Each n-gram that a text holds enters with its naive Bayes log-count ratio between toxic and other
labelled texts; a regularised logistic regression weighs these ratios.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.ragged import text_ngrams
from ledgerkit.llm.tables import ready_workers

#: Length of the n-grams in bytes, and bits of their hash.
WIDTH, BITS = 4, 20
#: Labelled texts that the classifier is fitted on at most, chosen by the hash of their id.
TRAINING_ROWS = 8_000
#: N-grams with a smaller log-count ratio carry no weight, nor do those whose share of toxic texts
#: lies fewer standard deviations from the share among all texts.
LEAST_RATIO, LEAST_DEVIATION = 1.0, 4.5
PASSES, STEP, PENALTY = 80, 0.02, 1e-6


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether the row is kept from training: CRC-32 of the id's text modulo ``parts`` equals ``part``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity, from 0 to 1; a text without known n-grams gets the share of toxic labels."""
        total = np.full(len(texts), self.bias)
        for start, stop, grams, row in text_ngrams(texts, WIDTH, BITS):
            known = self.weights[grams] != 0
            found = np.unique(row[known] << BITS | grams[known])
            total[start:stop] += np.bincount(found >> BITS, self.weights[found & (1 << BITS) - 1], stop - start)
        return _sigmoid(total)


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Fit on texts labelled 0 or 1.  With one kind of label only, every text gets the smoothed share."""
    toxic = np.asarray(toxic, float)
    prior = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(prior / (1 - prior)))
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(1 << BITS), bias)
    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Text and n-gram of each distinct pair, in small parts: training runs beside the driver program."""
        for start, _, grams, row in text_ngrams(texts, WIDTH, BITS, 1 << 19):
            keys = np.unique(row << BITS | grams)
            yield (keys >> BITS) + start, keys & (1 << BITS) - 1

    toxic_in, in_all = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for row, grams in found():
        toxic_in += np.bincount(grams, toxic[row], 1 << BITS)
        in_all += np.bincount(grams, minlength=1 << BITS)
    other_in = in_all - toxic_in
    ratio = np.log((toxic_in + 1) / (toxic_in + 1).sum()) - np.log((other_in + 1) / (other_in + 1).sum())
    share = toxic.mean()
    deviation = np.abs(toxic_in - in_all * share) / np.sqrt(np.maximum(in_all, 1) * share * (1 - share))
    ratio[(deviation < LEAST_DEVIATION) | (np.abs(ratio) < LEAST_RATIO)] = 0
    if not ratio.any():
        return ToxicityModel(np.zeros(1 << BITS), bias)
    chosen = [(row[ratio[grams] != 0], grams[ratio[grams] != 0]) for row, grams in found()]
    row, grams = (np.concatenate(c) for c in zip(*chosen, strict=True))
    used, column = np.unique(grams, return_inverse=True)
    value, size = ratio[grams], len(toxic)

    weights = np.zeros(len(used) + 1)  # the last one is the bias
    weights[-1] = bias
    slope, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, PASSES + 1):  # gradient descent with per-weight steps (Adam)
        error = (_sigmoid(weights[-1] + np.bincount(row, weights[column] * value, size)) - toxic) / size
        gradient = np.append(np.bincount(column, error[row] * value, len(used)) + PENALTY * weights[:-1], error.sum())
        slope = 0.9 * slope + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        weights -= STEP * slope / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    full = np.zeros(1 << BITS)
    full[used] = weights[:-1] * ratio[used]
    return ToxicityModel(full, float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents outside the held-out fifth.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1).  Rows with a null id or label are not used.
    """
    chosen = (labels.filter(F.col("toxic").isin(0, 1) & ~held_out("doc_id", 5, 0))
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id"))
    return fit(sample["text"], sample["toxic"].to_numpy())


def score(model: ToxicityModel, text: Column) -> Column:
    """The model's score of a text column; null texts count as empty."""
    spark = SparkSession.getActiveSession()
    ready_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return scored(text)


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``held_out`` (never trained on), ``score`` and ``predicted`` (score at least 0.5)."""
    scored = docs.select("doc_id", F.coalesce(held_out("doc_id", 5, 0), F.lit(True)).alias("held_out"),
                         score(train(docs, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of the documents table, learning from the labels table."""
    return toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
