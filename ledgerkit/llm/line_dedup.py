"""Drop lines and sentences that earlier documents already hold, up to variable fields.

Every line is sorted into a tree of fixed depth: its number of tokens, its leading tokens, and the
rest of it.  Tokens with digits are variable fields and count as equal.  The end of a path is a
template.  A line also stands under each of its halves, where it meets lines whose other half may
differ; it shares their template if just one token does, such as a name.  A template that an earlier
document holds is dropped from all later ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.ragged import WHITE, mix, row_slices, text_bytes, word_spans
from ledgerkit.llm.tables import arrow_map, ready_workers, written

#: Leading tokens that form a level of the tree.
LEADING = 3
#: Lines, and sentences, with at least this many tokens may have one more variable field.
FIELD_LINE, FIELD_SENTENCE = 6, 24
#: Shorter lines, and shorter sentences inside a line, are never dropped.
LEAST_LINE, LEAST_SENTENCE = 3, 8

_FIELD = np.uint64(0xF1E1D)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Halves(NamedTuple):
    """Lines under one of their halves: its path, the whole line's path, the text's row, and what tells the other half."""

    path: np.ndarray
    whole: np.ndarray
    row: np.ndarray
    plain: np.ndarray
    placed: np.ndarray
    size: np.ndarray


def one_token_apart(plain: np.ndarray, placed: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether halves of ``size`` tokens differ in one token at most, from the differences of their two sums.

    ``plain`` is the sum of all tokens' hashes, ``placed`` that of each hash times its place.  If one token
    differs, the second difference is the first one times the token's place.
    """
    even = np.maximum(plain & (~plain + np.uint64(1)), np.uint64(1))  # the largest power of two in it
    odd = plain // even
    inverse = odd
    for _ in range(5):
        inverse = inverse * (np.uint64(2) - odd * inverse)
    place = (placed // even) * inverse & (np.uint64((1 << 64) - 1) // even)
    return (place < size) & (place * plain == placed)


def others_but_one(path: np.ndarray, plain: np.ndarray, placed: np.ndarray, size: np.ndarray) -> pa.Array:
    """For each half, a hash of the other half's ``size`` tokens without one of them, for every token left out.

    ``plain`` is the sum of all tokens' hashes, ``placed`` that of each hash times its place.  Without the token at
    a place, ``placed`` less the place times ``plain`` stays the same.  So lines under one half that differ in
    one token at most have an equal hash, and others do not.
    """
    counts = size.astype(np.int64)
    ends = np.cumsum(counts)
    place = (np.arange(counts.sum()) - np.repeat(ends - counts, counts)).astype(np.uint64)
    path, plain, placed = (np.repeat(x, counts) for x in (path, plain, placed))
    found = mix(mix(path + place) ^ (placed - place * plain))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(found.view(np.int64)))


def templates(raw: np.ndarray, offsets: np.ndarray, together: bool = False) -> tuple[tuple[np.ndarray, ...], Halves]:
    """All template paths of a slice of texts, (path hash, row, first byte, end byte), and their halves.

    With ``together``, the lines of a text that are too short for a template get one for all of them, word
    for word, if they have enough words together.  It spans no bytes.
    """
    words, starts, ends, at = word_spans(raw, offsets)
    if not len(words):
        none, empty = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return (none, empty, empty, empty), Halves(none, none, empty, none, none, none)
    digits = np.append(0, np.cumsum((raw >= ord("0")) & (raw <= ord("9"))))
    exact, words = words, np.where(digits[ends] > digits[starts], _FIELD, words)
    row = np.searchsorted(at, np.arange(len(words)), side="right") - 1
    lines = np.append(0, np.cumsum(raw == ord("\n")))
    following = np.append(starts[1:], len(raw))
    line_end = (lines[following] > lines[ends]) | np.append(row[1:] != row[:-1], True)
    stop = line_end | np.isin(raw[ends - 1], np.frombuffer(b".!?", np.uint8))

    total = np.append(np.uint64(0), np.cumsum(words * _powers(_STEP, len(words)), dtype=np.uint64))
    back = _powers(_BACK, len(words) + 1)

    def hashed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((total[b] - total[a]) * back[a])

    def units(last: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        b = np.flatnonzero(last) + 1
        a = np.append(0, b[:-1])
        return a[b - a >= least], b[b - a >= least]

    pairs = np.unique(np.concatenate([np.stack(units(line_end, LEAST_LINE), 1), np.stack(units(stop, LEAST_SENTENCE), 1)]), axis=0)
    a, b = pairs[:, 0], pairs[:, 1]
    size = b - a
    lead = np.minimum(a + LEADING, b)
    paths = mix(mix(size.astype(np.uint64)) + hashed(a, lead) + hashed(lead, b) * np.uint64(3))
    # A unit reaches to the start of the next word, so the white space after it goes too.
    reach = np.where(np.append(row[1:] == row[:-1], False), following, offsets[row + 1])
    first, end = starts[a], reach[b - 1]
    found = paths, row[a], first, end

    ends_line = line_end[b - 1] & np.append(True, line_end)[a]
    branching = size >= np.where(ends_line, FIELD_LINE, FIELD_SENTENCE)
    a, b, whole = a[branching], b[branching], paths[branching]
    middle, length = (a + b) // 2, size[branching].astype(np.uint64)
    place = np.arange(len(words), dtype=np.uint64)
    plain, placed = (np.append(np.uint64(0), np.cumsum(x, dtype=np.uint64)) for x in (words, words * place))

    def half(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray, salt: int) -> tuple[np.ndarray, ...]:
        other = plain[d] - plain[c]
        return (mix(mix(length + np.uint64(salt)) + hashed(a, b)), whole, row[a], other,
                placed[d] - placed[c] - c.astype(np.uint64) * other, (d - c).astype(np.uint64))

    halves = Halves(*map(np.concatenate, zip(half(a, middle, middle, b, 1 << 40), half(middle, b, a, middle, 1 << 41), strict=True)))
    if not together:
        return found, halves
    sizes = np.diff(np.flatnonzero(line_end), prepend=-1)
    short = np.repeat(sizes < LEAST_LINE, sizes)
    total = np.append(np.uint64(0), np.cumsum(exact[short] * _powers(_STEP, int(short.sum())), dtype=np.uint64))
    cuts = np.searchsorted(row[short], np.arange(len(offsets)))
    held = np.flatnonzero(np.diff(cuts) >= LEAST_SENTENCE)
    a, b = cuts[held], cuts[held + 1]
    paths = mix(mix((b - a).astype(np.uint64)) + mix((total[b] - total[a]) * back[a]) * np.uint64(7))
    return tuple(np.concatenate(x) for x in zip(found, (paths, held, offsets[held], offsets[held]), strict=True)), halves


def _own_words_left(raw: np.ndarray, offsets: np.ndarray, keep: np.ndarray, short_repeated: np.ndarray) -> np.ndarray:
    """Whether each text keeps a line, or in all its lines a sentence's worth, of words that no earlier one holds.

    The short lines of the texts marked in ``short_repeated`` are not their own.
    """
    begin = ~WHITE[raw]
    begin[1:] &= WHITE[raw[:-1]]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    begin[edges] = ~WHITE[raw[edges]]
    at = np.flatnonzero(begin)
    row = np.searchsorted(offsets, at, side="right") - 1
    line = np.cumsum(raw == ord("\n"))[at] + row
    short = np.bincount(line)[line] < LEAST_LINE
    own = keep[at] & ~(short & short_repeated[row])
    row, line = row[own], line[own]
    whole = row[np.bincount(line)[line] >= LEAST_LINE]
    rows = len(offsets) - 1
    return (np.bincount(row, minlength=rows) >= LEAST_SENTENCE) | (np.bincount(whole, minlength=rows) > 0)


def without_templates(texts: pa.Array, dropped: pa.Array, drop_copies: bool = False) -> pa.Array:
    """The texts without the lines and sentences whose template is in the row's list ``dropped``.

    With ``drop_copies``, a text that has nothing of its own left becomes null.
    """
    raw, offsets = text_bytes(texts)
    keep = np.ones(len(raw) + 1, np.int8)
    gone = texts.is_null().to_numpy(zero_copy_only=False)
    for start, stop in row_slices(offsets):
        base = offsets[start]
        (paths, row, first, end), _ = templates(raw[base : offsets[stop]], offsets[start : stop + 1] - base, drop_copies)
        lists = dropped.slice(start, stop - start)
        owner = np.repeat(np.arange(stop - start), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        wanted = mix(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ mix(owner.astype(np.uint64)))
        hit = np.isin(mix(paths ^ mix(row.astype(np.uint64))), wanted)
        change = np.bincount(first[hit], minlength=offsets[stop] - base + 1) - np.bincount(end[hit], minlength=offsets[stop] - base + 1)
        keep[base : offsets[stop]] = np.cumsum(change)[:-1] == 0
        if drop_copies and hit.any():
            repeated, short_repeated = np.zeros((2, stop - start), bool)
            repeated[row[hit]] = True
            short_repeated[row[hit & (first == end)]] = True
            left = _own_words_left(raw[base : offsets[stop]], offsets[start : stop + 1] - base,
                                   keep[base : offsets[stop]].astype(bool), short_repeated)
            gone[start:stop] |= repeated & ~left
    kept = np.append(0, np.cumsum(keep[:-1], dtype=np.int64))
    data = raw[keep[:-1].astype(bool)]
    out = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(kept[offsets].astype(np.int64)), pa.py_buffer(data.tobytes()))
    return pa.array([None if missing else t for t, missing in zip(out.to_pylist(), gone.tolist(), strict=True)], pa.string())


def repeated_templates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", together: bool = False) -> DataFrame:
    """(doc, templates): per document the templates that a document with a smaller id holds as well."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            raw, offsets = text_bytes(batch["text"])
            ids = batch["doc"].to_numpy()
            for start, stop in row_slices(offsets):
                (paths, row, _, _), halves = templates(raw[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start], together)
                order = np.lexsort((paths, row))
                paths, row = paths[order], row[order]
                new = np.append(True, (paths[1:] != paths[:-1]) | (row[1:] != row[:-1]))[: len(paths)]
                paths, row = paths[new], row[new]
                whole = np.arange(len(paths) + len(halves.path)) < len(paths)
                extra = {name: pa.array(np.append(np.zeros(len(paths), np.uint64), getattr(halves, name)).view(np.int64), mask=whole)
                         for name in ("whole", "plain", "placed", "size")}
                yield {"template": np.append(paths, halves.path).view(np.int64), "doc": ids[start:stop][np.append(row, halves.row)], **extra}

    @F.arrow_udf("array<long>")
    def but_one(path: pa.Array, plain: pa.Array, placed: pa.Array, size: pa.Array) -> pa.Array:
        return others_but_one(*(x.to_numpy(zero_copy_only=False).view(np.uint64) for x in (path, plain, placed, size)))

    rows = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    # Texts are parsed once to find each template's first document and once for the join: stored, the rows take more than the texts.
    held = arrow_map(rows, listed, "template long, doc long, whole long, plain long, placed long, size long")
    # Only halves hold a whole line's path.  Those of equal lines alone are left out, as the lines themselves meet.
    first = (held.groupBy("template").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), (F.min("whole") < F.max("whole")).alias("mixed"))
             .filter("first < last AND coalesce(mixed, true)").select("template", "first", "mixed"))
    shared = written(held.join(first, "template").filter("mixed OR doc > first").drop("first", "mixed"), "shared-lines")
    lines = shared.filter("whole IS NOT NULL").groupBy("template", "whole", "plain", "placed", "size").agg(F.min("doc").alias("doc"))
    rest = lines.select("doc", "whole", F.explode(but_one("template", "plain", "placed", "size")).alias("rest"))
    earlier = rest.groupBy("rest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last").drop("last")
    alike = rest.join(earlier.hint("merge"), "rest").filter("doc > first").select("doc", F.col("whole").alias("template"))
    return (shared.filter("whole IS NULL").select("doc", "template").unionByName(alike)
            .groupBy("doc").agg(F.collect_set("template").alias("templates")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        drop_copies: bool = False) -> DataFrame:
    """``docs``, all rows and columns, with repeated lines and sentences taken out of the text.

    The document with the smallest id keeps a repeated line; repeats within one document stay, and so
    do lines of fewer than three tokens.  Null texts stay null, rows with a null id stay as they are,
    and rows that repeat an id count as one document.

    With ``drop_copies``, documents go that lose lines and have no line or sentence of their own left that is
    long enough to be compared.  Their shorter lines are then compared all together, so a list of short
    lines that no earlier document holds keeps its document.
    """
    found = written(repeated_templates(docs, id_col, text_col, drop_copies).toDF("__repeated_doc", "__repeated_templates"), "repeated-lines")
    ready_workers(docs.sparkSession)

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        return without_templates(texts, dropped, drop_copies)

    if drop_copies:
        cleaned = cleaned.asNondeterministic()  # or Spark runs it once more for the filter
    joined = docs.join(found, docs[id_col] == found["__repeated_doc"], "left")
    text = F.when(F.col("__repeated_doc").isNull(), F.col(text_col)).otherwise(
        cleaned(F.when(F.col("__repeated_doc").isNotNull(), F.col(text_col)), F.col("__repeated_templates")))
    if not drop_copies:
        return joined.withColumn(text_col, text).select(*docs.columns)
    left = joined.withColumn("__left", text).filter(F.col(text_col).isNull() | F.col("__left").isNotNull())
    return left.withColumn(text_col, F.col("__left")).select(*docs.columns)


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without repeated lines: doc_id, text and its new length n_chars."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
