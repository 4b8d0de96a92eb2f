"""Token ids, decoded texts and token counts, against the tokenizer library itself."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerkit.llm import token_codec, token_counts

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Made-up texts: special strings, white space of all kinds, odd characters, long runs.
ODD = ["", " ", "a", "\n\n \t x", "It's<|endoftext|>we'll <|startoftext|> go", "Ünïcödé   日本語 😀👍🏽 ​", "é İ",
       "a" * 700, "ab" * 400, " " * 300 + "x", "'" * 99 + "s", "123456789 " * 40, "x\r\ny\x0bz", "<|endoftext|>" * 30, "Ƛ՘!"]


def mixed(rng: random.Random, n: int) -> str:
    parts = ["the", " ", "'s", "'ll", "'", "\n", "  ", "thereou", "É", "日本", "😀", "42", "!!", "<|endoftext|>", "zq", "\t", "<|", "aaaa", "..."]
    return "".join(rng.choice(parts) for _ in range(n))


def test_joined_halves_equal_the_whole():
    rng = random.Random(5)
    codec = token_codec.Codec(open(BYTES, encoding="utf-8").read())
    texts = [mixed(rng, rng.randrange(1, 400)) for _ in range(500)] + ["".join(rng.choice("etaoin") for _ in range(3000)) for _ in range(20)]
    for text in texts + ODD:
        whole = np.array(codec.tokenizer.encode(text, add_special_tokens=False).ids)
        assert np.array_equal(whole, codec.encode(text)), text
        joined = codec.join_all([codec.encode(p) for p in token_codec.pieces(text, rng.choice([3, 17, 90, 500]))])
        assert np.array_equal(whole, joined), text


def test_every_character_splits_alike():
    codec = token_codec.Codec(open(BYTES, encoding="utf-8").read())
    counter = token_counts.Counter(open(WORDS, encoding="utf-8").read())
    words = Tokenizer.from_file(WORDS)
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for k in range(0, len(characters), 400):
        part = [c for c in characters[k : k + 400] if codec.characters.all_in(c)]
        text = "".join(f"a{c}1{c}!{c} {c}B" for c in part)
        assert codec.encode(text).tolist() == codec.tokenizer.encode(text, add_special_tokens=False).ids, hex(k)
        assert counter.count([text]) == [len(words.encode(text, add_special_tokens=False).ids)], hex(k)


def test_codec_equals_library(spark):
    texts = [*ODD, None, *(mixed(random.Random(k), 200) for k in range(5))]
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(7, texts[7], "repeated"), (None, "no id " * 50, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    done = token_codec.decode(token_codec.encode(docs, BYTES, piece_chars=64), BYTES).collect()
    at_once = token_codec.encode(docs, BYTES, piece_chars=64, decoded=True).collect()
    assert sorted(at_once, key=repr) == sorted(done, key=repr)
    library = Tokenizer.from_file(BYTES)
    expected = []
    for number, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((number, len(ids), ids, library.decode(ids, skip_special_tokens=False)))
    got = [(r.doc_id, r.n_tokens, np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded) for r in done]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert all(decoded == (text or "") for (_, text, _), (_, _, _, decoded) in zip(rows, expected, strict=True))


@pytest.mark.parametrize("remembered", [500_000, 3])
def test_counts_equal_library(spark, monkeypatch, remembered):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", remembered)
    library = Tokenizer.from_file(WORDS)
    texts = [*ODD, *(mixed(random.Random(k), 300) for k in range(200))]
    counter = token_counts.Counter(open(WORDS, encoding="utf-8").read())
    assert counter.count(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_long_words_count_like_the_library():
    rng = random.Random(3)
    library, counter = Tokenizer.from_file(WORDS), token_counts.Counter(open(WORDS, encoding="utf-8").read())
    words = ["".join(rng.choice(letters) for _ in range(size)) for letters in ["a", "ab", "éabc", "etaoinshr"]
             for size in [1, 256, 512, 513, 1025, 5000, 200_000]] + ["ing" * 500, "the" * 371 + "t"]
    assert counter.merge(words).tolist() == [len(library.encode(w, add_special_tokens=False).ids) for w in words]


def test_count_columns(spark):
    docs = spark.createDataFrame([(1, "É a", 0), (1, None, 0), (None, "x " * 3000, 0)], "doc_id long, text string, n_bytes int")
    got = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(docs, WORDS).collect()}
    library = Tokenizer.from_file(WORDS)
    assert got == {(1, 4, len(library.encode("É a", add_special_tokens=False).ids), False), (1, 0, 0, False), (None, 6000, 3000, True)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_codec.digests(docs, BYTES).count() == 0
    assert token_counts.token_counts(docs, WORDS).count() == 0
