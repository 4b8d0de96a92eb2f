"""Exact token counts of documents, by merging the symbols of many words at once.

The words of a batch are held as one ragged array of symbols.  In every pass each word's
lowest-ranked pair is merged wherever it stands, for all words together; what survives is counted.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.characters import SettledCharacters
from ledgerkit.llm.tables import arrow_map

#: Words whose counts a worker remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 500_000
#: Words merged together.
WORDS_AT_ONCE = 50_000
#: Bytes of a piece.  Words of more than two pieces are merged piece by piece.
PIECE = 256
_NEVER = np.iinfo(np.int64).max


class Counter:
    """Counts the tokens that a tokenizer definition (normalizer, splitter, BPE merges) gives."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        parsed = json.loads(definition)
        # The tokenizer's own steps for a lower-casing splitter, or None if it has others.
        known = [n["type"] for n in parsed["normalizer"]["normalizers"]] == ["NFC", "Replace", "Lowercase"]
        split = parsed["pre_tokenizer"]["pretokenizers"][0]
        self.words = regex.compile(split["pattern"]["Regex"]) if known and split["behavior"] == "Removed" and split["invert"] else None
        self.characters = SettledCharacters("Σ")  # its lower case depends on its place in the word
        special = sorted((t["content"] for t in parsed["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        vocab, end = parsed["model"]["vocab"], parsed["model"]["end_of_word_suffix"] or ""
        self.size = max(vocab.values()) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.results = np.array([vocab[a + b] for a, b in merges], np.int64)
        # Symbol of each byte, inside a word and at its end.  The byte alphabet writes printable characters as
        # themselves and the other bytes, in order, as the characters from 256 on.
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        plain = {ord(c) for c in alphabet if ord(c) < 256}
        others = iter(range(256, 512))
        symbols = [chr(b) if b in plain else chr(next(others)) for b in range(256)]
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + end] for s in symbols], np.int64)
        self.known: dict[str, int] = {}

    def survivors(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pairs of every word; returns the first place and the number of each symbol left, in order."""
        place, done = np.arange(len(symbols)), []
        while len(symbols):
            pairs = np.where(word[1:] == word[:-1], symbols[:-1] * self.size + symbols[1:], -1)
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            rank = np.append(np.where(self.keys[at] == pairs, self.ranks[at], _NEVER), _NEVER)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            least = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            alive = least != _NEVER
            done.append((place[~alive], symbols[~alive]))  # words that are finished leave
            chosen = np.flatnonzero(alive & (rank == least))
            if not len(chosen):
                break
            # In a run like "aaa" the pairs overlap: take every second one from the left.
            fresh = np.append(True, np.diff(chosen) != 1)
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
            symbols[chosen] = self.results[rank[chosen]]
            alive[chosen + 1] = False
            symbols, word, place = symbols[alive], word[alive], place[alive]
        places, left = (np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*done, strict=True)) if done else (place, symbols)
        order = np.argsort(places)
        return places[order], left[order]

    def joined(self, symbols: np.ndarray) -> int:
        """Number of symbols that survive in one long word, merged in pieces that are then joined in pairs.

        Around each join a few symbols are merged anew, twice as many each time, until the outermost
        ones come out as they were: then nothing beyond them changes either.
        """
        places, left = self.survivors(symbols.copy(), np.arange(len(symbols)) // PIECE)
        step = PIECE
        while step < len(symbols):
            joins, reach, changed = np.arange(step, len(symbols), 2 * step), 4, []
            first, middle, end = (np.searchsorted(places, p) for p in (joins - step, joins, joins + step))
            while len(joins):
                low, high = np.maximum(middle - reach, first), np.minimum(middle + reach, end)
                bounds = np.append(places, len(symbols))
                sizes = bounds[high] - bounds[low]
                window = np.repeat(np.arange(len(joins)), sizes)
                offset = np.cumsum(sizes) - sizes
                source = np.arange(len(window)) - offset[window] + bounds[low][window]
                at, fresh = self.survivors(symbols[source], window)
                owner = window[at]
                starts = np.searchsorted(owner, np.arange(len(joins)))
                stops = np.append(starts[1:], len(owner))
                same = (((low == first) | (fresh[starts] == left[low])) & ((high == end) | (fresh[stops - 1] == left[high - 1])))
                kept = same[owner]
                changed.append((low[same], high[same], source[at[kept]], fresh[kept]))
                first, middle, end, joins = first[~same], middle[~same], end[~same], joins[~same]
                reach *= 2
            low, high, at, fresh = (np.concatenate(part) for part in zip(*changed, strict=True))
            inside = np.zeros(len(places) + 1, np.int64)
            np.add.at(inside, low, 1)
            np.add.at(inside, high, -1)
            outside = np.cumsum(inside)[:-1] == 0
            places, left = np.append(places[outside], at), np.append(left[outside], fresh)
            order = np.argsort(places)
            places, left, step = places[order], left[order], 2 * step
        return len(left)

    def merge(self, words: list[str]) -> np.ndarray:
        """Number of symbols that survive in each word."""
        encoded = [w.encode() for w in words]
        sizes = np.array([len(w) for w in encoded], np.int64)
        raw = np.frombuffer(b"".join(encoded), np.uint8)
        symbols, ends = self.inner[raw], np.cumsum(sizes)
        symbols[ends - 1] = self.last[raw[ends - 1]]
        word, long = np.repeat(np.arange(len(words)), sizes), sizes > 2 * PIECE
        short = ~long[word]
        word, part = word[short], symbols[short]
        counts = np.bincount(word[self.survivors(part, word)[0]], minlength=len(words))
        for k in np.flatnonzero(long).tolist():
            counts[k] = self.joined(symbols[ends[k] - sizes[k] : ends[k]])
        return counts

    def learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.known.clear()
        fresh = sorted(words, key=len)
        for k in range(0, len(fresh), WORDS_AT_ONCE):
            part = fresh[k : k + WORDS_AT_ONCE]
            self.known.update(zip(part, self.merge(part).tolist(), strict=True))

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens, as the tokenizer normalizes and splits it."""
        if self.words and self.characters.all_in(text):
            return self.words.findall(unicodedata.normalize("NFC", text).lower())
        text = self.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def count(self, texts: list[str]) -> list[int]:
        special, split = [], []
        for text in texts:
            parts = self.special.split(text)
            special.append(len(parts) - 1)
            split.append([w for p in parts if p for w in self.split(p)])
        fresh = {w for words in split for w in words if w not in self.known}
        if fresh:
            if len(self.known) + len(fresh) > REMEMBERED_WORDS:
                fresh = {w for words in split for w in words}
            self.learn(fresh)
        return [n + sum(map(self.known.__getitem__, words)) for n, words in zip(special, split, strict=True)]


@lru_cache(maxsize=2)
def counter(definition: str) -> Counter:
    return Counter(definition)


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """Per row: ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    Counts equal those of the tokenizer's own ``encode`` without added special tokens; a special
    token's text inside a document counts as that token.  Null texts count as empty.  Null and
    repeated ids are kept.  Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        known = counter(definition.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                yield {"id": part["id"], "n_bytes": part["n_bytes"],
                       "n_tokens": np.array(known.count(part["text"].to_pylist()), np.int64)}

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text"))
    return (arrow_map(rows, work, "id long, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the documents table with the lower-casing tokenizer of the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
