"""Allow or block URLs: explicit host and path rules first, then a character language model.

Two smoothed variable-order Markov models are fitted, one on URLs that the rules allow and one on
those they block.  Any other URL is blocked if its log-likelihood per character is higher under the
second model than under the first by more than a calibrated margin.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.ragged import SLICE_BYTES, byte_ngrams, row_slices, text_bytes
from ledgerkit.llm.tables import ready_workers

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
#: Characters of context at most, and bits of the hash that counts are kept under.
ORDER, BITS = 4, 18
#: URLs of each kind that the models are fitted on at most, chosen by the hash of the URL.
TRAINING_URLS = 20_000
#: Every fifth training URL only sets the margin.
CALIBRATION = 5
#: Weight of the shorter context when a longer one has been seen often.
SMOOTHING = 2.0


def _marked(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """URL bytes, each URL led by ``ORDER`` zero bytes and ended by one, with its offsets."""
    raw, offsets = text_bytes(urls)
    sizes = np.diff(offsets)
    out = np.zeros(len(raw) + len(sizes) * (ORDER + 1), np.uint8)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[np.arange(len(raw)) + row * (ORDER + 1) + ORDER] = raw
    return out, offsets + np.arange(len(offsets)) * (ORDER + 1)


@dataclass
class MarkovModel:
    """Counts of byte n-grams of 1 to ``ORDER`` + 1 bytes, and of their contexts."""

    grams: list[np.ndarray]
    contexts: list[np.ndarray]

    @classmethod
    def fit(cls, urls: pa.Array) -> MarkovModel:
        raw, offsets = _marked(urls)
        scored = np.ones(len(raw), bool)
        for k in range(ORDER):
            scored[offsets[:-1] + k] = False
        at = np.flatnonzero(scored)
        grams = [np.bincount(byte_ngrams(raw, n + 1, BITS)[at - n], minlength=1 << BITS) for n in range(ORDER + 1)]
        contexts = [np.array([len(at)])] + [np.bincount(byte_ngrams(raw, n, BITS)[at - n], minlength=1 << BITS) for n in range(1, ORDER + 1)]
        return cls(grams, contexts)

    def log_probability(self, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Of the byte at each position, from contexts of growing length."""
        p = (self.grams[0][byte_ngrams(raw, 1, BITS)[at]] + 1 / 256) / (self.contexts[0][0] + 1)
        for n in range(1, ORDER + 1):
            seen = self.contexts[n][byte_ngrams(raw, n, BITS)[at - n]]
            p = (self.grams[n][byte_ngrams(raw, n + 1, BITS)[at - n]] + SMOOTHING * p) / (seen + SMOOTHING)
        return np.log(p)


@dataclass
class UrlModel:
    allowed: MarkovModel
    blocked: MarkovModel
    margin: float = 0.0

    def difference(self, urls: pa.Array) -> np.ndarray:
        """Per URL the mean over its characters of log P(blocked) - log P(allowed)."""
        raw, offsets = _marked(urls)
        out = np.zeros(len(urls))
        for start, stop in row_slices(offsets, SLICE_BYTES):
            part = raw[offsets[start] : offsets[stop]]
            at = offsets[start : stop + 1] - offsets[start]
            row = np.repeat(np.arange(stop - start), np.diff(at))
            place = np.flatnonzero(np.arange(len(part)) - at[row] >= ORDER)
            gain = self.blocked.log_probability(part, place) - self.allowed.log_probability(part, place)
            out[start:stop] = np.bincount(row[place], gain, stop - start) / np.maximum(np.diff(at) - ORDER, 1)
        return out


def fit(allowed: pa.Array, blocked: pa.Array) -> UrlModel:
    """Fit both models; the margin gives the best balanced accuracy on URLs kept from the fit."""
    def part(urls: pa.Array, kept: bool) -> pa.Array:
        if len(urls) < 2 * CALIBRATION:
            return urls
        return urls.filter(pa.array((np.arange(len(urls)) % CALIBRATION == 0) == kept))

    model = UrlModel(MarkovModel.fit(part(allowed, False)), MarkovModel.fit(part(blocked, False)))
    good, bad = (np.sort(model.difference(part(u, True))) for u in (allowed, blocked))
    if len(good) and len(bad):
        tried = np.unique(np.concatenate([good, bad]))
        tried = np.append((tried[1:] + tried[:-1]) / 2, 0.0)
        right = np.searchsorted(good, tried, side="right") / len(good) + 1 - np.searchsorted(bad, tried, side="right") / len(bad)
        best = tried[right == right.max()]
        model.margin = float(best[np.argsort(np.abs(best), kind="stable")[0]])
    return model


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule whose host is the URL's or a parent domain, and whose path starts the URL's; else null."""
    fits = []
    for _, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, _, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``id_col``, host, path, rule, verdict, and ``difference`` for URLs without a rule.

    ``difference`` is the model's log-likelihood per character as a blocked URL less that as an allowed
    one.  If the rules allow or block no URL at all, there is nothing to learn, and the rest is allowed.
    """
    url = F.col(url_col)
    judged = (pages.select(F.col(id_col).alias("id"), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)))
    verdict = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(action)) for action, rule in rules], F.lit(None).cast("string"))
    judged = judged.withColumn("ruled", verdict)

    def examples(action: str) -> pa.Array:
        rows = judged.filter(F.col("ruled") == action).select("url").distinct()
        return rows.orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS).toArrow()["url"].combine_chunks()

    allowed, blocked = examples("allow"), examples("block")
    difference, margin = F.lit(0.0), 0.0
    if len(allowed) and len(blocked):
        model = fit(allowed, blocked)
        ready_workers(pages.sparkSession)
        shared, margin = pages.sparkSession.sparkContext.broadcast(model), model.margin

        @F.arrow_udf("double")
        def compared(urls: pa.Array) -> pa.Array:
            return pa.array(shared.value.difference(urls))

        difference = compared(F.coalesce(F.col("url"), F.lit("")))
    return (judged.withColumn("difference", difference)
            .select(F.col("id").alias(id_col), "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("difference") > margin, "block").otherwise("allow")).alias("verdict"),
                    F.when(F.col("rule").isNull(), F.col("difference")).alias("difference")))


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every URL of the pages table."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
