"""Byte-pair encoding of whole documents to token ids, and back.

Short texts are encoded as they are.  A long text is cut in halves, again and again, and the pieces
are encoded in parallel.  Neighbouring pieces are then joined as a tree: the tokens around each cut
are encoded again in a growing window, until the window gives back the outer tokens of both sides.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.characters import SettledCharacters
from ledgerkit.llm.tables import arrow_map, ready_workers

#: Longest piece that is encoded at once, in characters.
PIECE_CHARS = 32_768
#: Tokens on each side of a cut that are first encoded again; their outer half must come back unchanged.
WINDOW = 32
#: Texts encoded or decoded before a batch is handed on.
ROWS = 256
#: How a byte-level tokenizer splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Codec:
    """A byte-level BPE tokenizer whose ids follow the order of its merges.

    tiktoken encodes with the same vocabulary, several times faster; texts with code points that the
    two libraries may split differently go to the tokenizer itself.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tiktoken import Encoding
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The byte alphabet: printable characters stand for themselves, the others for 256 and up, in order.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
        assert set(byte) == set(pre_tokenizers.ByteLevel.alphabet())
        special = {k: t.content.encode() for k, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.token_bytes = {k: special[k] if k in special else bytes(byte[c] for c in t)
                            for t, k in self.tokenizer.get_vocab(with_added_tokens=True).items()}

        self.fast = Encoding("byte-level", pat_str=SPLIT, special_tokens={b.decode(): k for k, b in special.items()},
                             mergeable_ranks={b: k for k, b in self.token_bytes.items() if k not in special})
        self.characters = SettledCharacters()

    def encode(self, text: str) -> np.ndarray:
        if self.characters.all_in(text):
            return np.array(self.fast.encode(text, allowed_special="all"), "<u4")
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens of the joined text, from those of its two parts."""
        def opens(token: int) -> bool:  # starts with a whole character
            return self.token_bytes[int(token)][0] & 0xC0 != 0x80

        size = WINDOW
        while True:
            a, b = max(len(left) - size, 0), min(size, len(right))
            while a and not opens(left[a]):
                a -= 1
            while b < len(right) and not opens(right[b]):
                b += 1
            text = b"".join(self.token_bytes[int(t)] for t in (*left[a:], *right[:b])).decode()
            middle, outer = self.encode(text), size // 2
            if ((not a or np.array_equal(middle[:outer], left[a : a + outer]))
                    and (b == len(right) or np.array_equal(middle[-outer:], right[b - outer : b]))):
                return np.concatenate([left[:a], middle, right[b:]])
            size *= 2

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        while len(parts) > 1:
            parts = [self.join(*parts[k : k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
        return parts[0]


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    return Codec(definition)


def pieces(text: str, limit: int) -> list[str]:
    """The text in halves of halves, none longer than ``limit``."""
    if len(text) <= limit:
        return [text]
    middle = len(text) // 2
    return pieces(text[:middle], limit) + pieces(text[middle:], limit)


def _definition(df: DataFrame, path: str):
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
           piece_chars: int = PIECE_CHARS, decoded: bool = False) -> DataFrame:
    """Token ids of every text, as the tokenizer's own ``encode`` gives them without added special tokens.

    Returns ``id_col`` (long), ``n_tokens`` and ``token_ids``, a binary of little-endian unsigned
    32-bit integers, one row per input row.  Null texts count as empty and have no tokens.  Null and
    repeated ids are kept.  Other columns are ignored.  With ``decoded``, that column has the text that
    the ids decode to.
    """
    definition = _definition(docs, tokenizer_path)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        bpe = codec(definition.value)
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                part = batch.slice(k, ROWS)
                ids = [bpe.encode(t) for t in part["text"].to_pylist()]
                done = {name: part[name] for name in part.schema.names if name != "text"} | {
                    "n_tokens": np.array([len(i) for i in ids], np.int64),
                    "token_ids": pa.array([i.tobytes() for i in ids], pa.binary())}
                whole_texts = decoded and "piece" not in done
                yield done | ({"decoded": pa.array(map(bpe.decode, ids), pa.string())} if whole_texts else {})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = pieces(row["text"], piece_chars)
                yield {"id": pa.array([row["id"]] * len(parts), pa.int64()), "name": [row["name"]] * len(parts),
                       "piece": np.arange(len(parts)), "text": parts}

    def joined(group: pd.DataFrame) -> pd.DataFrame:
        # Repeated rows have equal pieces: one of each is joined, and the result given once per row.
        copies = int((group["piece"] == 0).sum())
        group = group.drop_duplicates("piece").sort_values("piece")
        ids = codec(definition.value).join_all([np.frombuffer(i, "<u4") for i in group["token_ids"]])
        one = {"id": group["id"].iloc[0], "n_tokens": len(ids), "token_ids": ids.tobytes()}
        if decoded:
            one["decoded"] = codec(definition.value).decode(ids)
        return pd.DataFrame([one] * copies).astype({"id": "Int64"})

    schema = "id long, n_tokens long, token_ids binary" + ", decoded string" * decoded
    short = arrow_map(rows.filter(F.length("text") <= piece_chars), encoded, schema)
    long = rows.filter(F.length("text") > piece_chars).withColumn("name", F.sha2("text", 256))
    spread = arrow_map(long, cut, "id long, name string, piece long, text string").repartition("id", "name", "piece")
    parts = arrow_map(spread, encoded, "id long, name string, piece long, n_tokens long, token_ids binary")
    ready_workers(docs.sparkSession)
    whole = parts.groupBy("id", "name").applyInPandas(joined, schema)
    return short.unionByName(whole).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids`` with special tokens written out."""
    definition = _definition(encoded, tokenizer_path)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        bpe = codec(definition.value)
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                part = batch.slice(k, ROWS)
                texts = [bpe.decode(np.frombuffer(i or b"", "<u4")) for i in part["token_ids"].to_pylist()]
                yield {name: part[name] for name in part.schema.names} | {"decoded": pa.array(texts, pa.string())}

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return arrow_map(encoded, work, f"{fields}, decoded string")


def digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document the token count and SHA-256 digests of its ids and of the text decoded from them."""
    done = encode(docs, tokenizer_path, decoded=True)
    return done.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def run_token_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode the documents table with the byte-level tokenizer of the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return digests(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
