"""Language of texts from averaged embeddings of hashed character n-grams and a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.ragged import text_ngrams
from ledgerkit.llm.tables import ready_workers
from ledgerkit.llm.toxicity import held_out

#: Length of the n-grams in bytes, bits of their hash, and size of an embedding.
WIDTH, BITS, SIZE = 3, 16, 16
#: Texts that the model is fitted on at most, chosen by the hash of their id.
TRAINING_ROWS = 6_000
PASSES, BATCH, STEP = 6, 32, 0.5
#: Every fifth training text only sets the score below which a prediction counts as uncertain ...
CALIBRATION = 5
#: ... so that at least this share of the certain predictions is right.
PRECISION = 0.99
UNKNOWN = "und"


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Per n-gram and language, the product of its embedding and the softmax weights.
    table: np.ndarray
    bias: np.ndarray
    #: Score from which a prediction is certain.
    certain: float = 0.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        total = np.zeros((len(texts), len(self.languages)))
        for start, stop, grams, row in text_ngrams(texts, WIDTH, BITS):
            count = np.maximum(np.bincount(row, minlength=stop - start), 1)
            for k in range(len(self.languages)):
                total[start:stop, k] = np.bincount(row, self.table[k][grams], stop - start) / count
        return _softmax(total + self.bias)


def fit(texts: pa.Array, languages: np.ndarray) -> LanguageModel:
    """Train embeddings and softmax by stochastic gradient descent, then calibrate the rejection."""
    names, target = np.unique(np.asarray(languages, str), return_inverse=True)
    random = np.random.default_rng(7)
    embedding = random.normal(0, 0.1, (1 << BITS, SIZE))
    weights, bias = np.zeros((SIZE, len(names))), np.zeros(len(names))
    bags = []
    for start, stop, grams, row in text_ngrams(texts, WIDTH, BITS):
        keys, counts = np.unique(row << BITS | grams, return_counts=True)
        cuts = np.searchsorted(keys >> BITS, np.arange(stop - start + 1))
        bags += [(keys[a:b] & (1 << BITS) - 1, counts[a:b] / max(counts[a:b].sum(), 1))
                 for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    fitted = np.flatnonzero(np.arange(len(bags)) % CALIBRATION != 0) if len(bags) >= 10 * CALIBRATION else np.arange(len(bags))
    for turn in range(PASSES):
        order = random.permutation(fitted)
        for k in range(0, len(order), BATCH):
            rows = order[k : k + BATCH]
            grams = np.concatenate([bags[r][0] for r in rows])
            share = np.concatenate([bags[r][1] for r in rows])
            owner = np.repeat(np.arange(len(rows)), [len(bags[r][0]) for r in rows])
            mean = np.stack([bags[r][1] @ embedding[bags[r][0]] for r in rows])
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            rate = STEP * (1 - turn / PASSES)
            back = error @ weights.T
            weights -= rate * mean.T @ error
            bias -= rate * error.mean(axis=0)
            np.add.at(embedding, grams, -rate * share[:, None] * back[owner])
    model = LanguageModel(names.tolist(), np.ascontiguousarray((embedding @ weights).T), bias)
    kept = np.setdiff1d(np.arange(len(bags)), fitted) if len(fitted) < len(bags) else fitted
    if len(kept):
        guess = model.probabilities(texts.take(pa.array(kept)))
        top, right = guess.max(axis=1), guess.argmax(axis=1) == target[kept]
        order = np.argsort(-top, kind="stable")
        good = np.flatnonzero(np.cumsum(right[order]) >= PRECISION * np.arange(1, len(order) + 1))
        model.certain = float(top[order][good[-1]]) if len(good) else 1.0
    return model


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on at most ``rows`` documents with text and language, outside the held-out quarter."""
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("doc_id", 4, 2))
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = (usable.select("doc_id", "text", "lang").join(F.broadcast(chosen.distinct()), "doc_id")
              .toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending"), ("text", "ascending")]))
    return fit(sample["text"].combine_chunks(), sample["lang"].to_numpy())


def predict(model: LanguageModel, text: Column) -> Column:
    """A struct (lang_pred, score) for a text column."""
    spark = SparkSession.getActiveSession()
    ready_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        guess = shared.value.probabilities(texts)
        names = pa.array(shared.value.languages, pa.string())
        return pa.StructArray.from_arrays([names.take(pa.array(guess.argmax(axis=1))), pa.array(guess.max(axis=1))],
                                          ["lang_pred", "score"])

    return predicted(text)


def languages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``held_out``, ``lang_pred``, ``score`` and ``certain``.

    ``lang_pred`` is a language seen in training, or ``und`` with score 0 for a text that is null or
    has no letter, or when there is nothing to learn from.  ``certain`` is false for predictions
    that the calibrated rejection would turn away.
    """
    model = train(docs) if docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("doc_id", 4, 2)).head(1) else None
    rows = docs.select("doc_id", F.coalesce(held_out("doc_id", 4, 2), F.lit(True)).alias("held_out"), "text")
    if model is None:
        return rows.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("certain"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    guessed = rows.select("doc_id", "held_out", letters.alias("letters"), predict(model, F.col("text")).alias("guess"))
    return guessed.select("doc_id", "held_out",
                          F.when(F.col("letters"), F.col("guess.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                          F.when(F.col("letters"), F.col("guess.score")).otherwise(0.0).alias("score"),
                          (F.col("letters") & (F.col("guess.score") >= model.certain)).alias("certain"))


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document of the documents table."""
    return languages(spark.read.parquet(f"{data_dir}/documents.parquet"))
