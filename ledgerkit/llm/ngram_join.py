"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The document by n-gram incidence matrix is multiplied with its transpose block by block.  Only the
rarest n-grams of each document take part in the first product: two sets as similar as asked for
must share one of them, and must share more of them the larger the sets are.  Pairs whose overlap
count stays below that bound are discarded.  What is left is multiplied over whole sets, so documents
share a group exactly when a chain of similar pairs joins them.  Only the groups are computed, not the
list of similar pairs: two documents of a group can be less similar than asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerkit.llm.ragged import mix, shingle_sets
from ledgerkit.llm.tables import arrow_map, by_ids, sorted_groups, written
from ledgerkit.operators.links import components

#: N-grams seen this often in one task's slice of the corpus are listed as frequent.
FREQUENT_IN_SLICE = 2
#: Length of the list of frequent n-grams.  It decides the order in which n-grams are tried, never the result.
FREQUENT_LISTED = 1 << 18
#: N-grams shared by more documents than this are multiplied as blocks instead of as pairs.
PAIR_BUCKET = 24
#: Documents that one task multiplies at once; larger blocks are cut into a grid.
BLOCK_DOCS = 4096

_RARE = np.uint64((1 << 60) - 1)


def _frequent(docs: DataFrame, width: int) -> np.ndarray:
    """Frequent n-gram hashes (sorted) and their rank class 1 to 15, as an array of two columns."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held, size = [], 0

        def listed() -> dict:
            values, counts = np.unique(np.concatenate(held) if held else np.zeros(0, np.uint64), return_counts=True)
            often = counts >= FREQUENT_IN_SLICE
            return {"gram": values[often].view(np.int64), "docs": counts[often].astype(np.int64)}

        for batch in batches:
            for found in shingle_sets(batch["text"], width):
                held.append(found & _RARE)
                size += len(found)
                if size > 2_000_000:
                    yield listed()
                    held, size = [], 0
        yield listed()

    top = (arrow_map(docs.select("text"), count, "gram long, docs long")
           .groupBy("gram").agg(F.sum("docs").alias("docs")).orderBy(F.desc("docs"), "gram").limit(FREQUENT_LISTED)
           .toArrow().sort_by("gram"))
    rank = np.clip(np.log2(top["docs"].to_numpy() + 1), 1, 15)
    return np.stack([top["gram"].to_numpy().view(np.uint64), rank.astype(np.uint64)])


def _ordered(found: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The set with its frequency class in the top four bits, rarest first."""
    found = found & _RARE
    if frequent.shape[1] and len(found):
        at = np.minimum(np.searchsorted(frequent[0], found), frequent.shape[1] - 1)
        found = found | np.where(frequent[0][at] == found, frequent[1][at] << np.uint64(60), np.uint64(0))
    return np.sort(found)


def _needed(size: int, percent: int) -> int:
    return -(-percent * size // 100)


def set_summary(docs: DataFrame, width: int) -> DataFrame:
    """Per row of (doc, text): the number of distinct n-grams and a 128-bit name of the set."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], width))
            names = [np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                     for salt in (0x51ED27, 0xC0FFEE)]
            yield {"doc": batch["doc"], "n": np.array([len(s) for s in sets], np.int64), "s1": names[0], "s2": names[1]}

    return arrow_map(docs.select("doc", "text"), summarise, "doc long, n long, s1 long, s2 long")


def _postings(docs: DataFrame, width: int, percent: int, frequent) -> DataFrame:
    """(gram, doc, n) for the rarest n-grams of each document, as many as a similar document must hit."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            grams, docs_, sizes = [], [], []
            for doc, found in zip(batch["doc"].to_pylist(), shingle_sets(batch["text"], width), strict=True):
                size = len(found)
                if size and doc is not None:
                    grams.append(_ordered(found, frequent.value)[: size - _needed(size, percent) + 1])
                    docs_.append(doc)
                    sizes.append(size)
            each = [len(g) for g in grams]
            yield {"gram": (np.concatenate(grams) if grams else np.zeros(0, np.uint64)).view(np.int64),
                   "doc": np.repeat(np.array(docs_, np.int64), each), "n": np.repeat(np.array(sizes, np.int32), each)}

    return arrow_map(docs.select("doc", "text"), post, "gram long, doc long, n int")


def _candidate_blocks(postings: DataFrame, percent: int) -> DataFrame:
    """(block, doc): documents that may be similar meet in at least one block."""
    rare = postings.filter("shiftrightunsigned(gram, 60) = 0")
    gram = Window.partitionBy("gram")
    rare = rare.withColumns({"docs": F.count("*").over(gram), "least": F.min("doc").over(gram)}).filter("docs > 1")
    common = postings.filter("shiftrightunsigned(gram, 60) > 0")
    counted = common.groupBy("gram").agg(F.count("*").alias("docs"), F.min("doc").alias("least")).filter("docs > 1")
    # Documents that share a seldom n-gram stand together in one short list, all others alone.
    alone = F.when(F.col("docs") > PAIR_BUCKET, F.col("doc")).alias("alone")
    shared = written(rare.unionByName(common.join(counted, "gram")).groupBy("gram", "least", alone)
                     .agg(F.sort_array(F.collect_list(F.struct("doc", "n"))).alias("held")).drop("gram"), "shared-grams")

    pairs = (shared.filter("alone is null").select("held", F.posexplode("held").alias("at", "a"))
             .select("a", F.explode(F.slice("held", F.col("at") + 2, PAIR_BUCKET)).alias("b"))
             .select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b"), F.col("a.n").alias("na"), F.col("b.n").alias("nb"))
             .filter((F.col("a") < F.col("b")) & (100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")))
             .groupBy("a", "b", "na", "nb").agg(F.count("*").alias("overlap")))
    # Elements outside both prefixes can add at most what the larger remainder holds.
    rest = F.greatest(*(F.floor(percent * F.col(n) / F.lit(100)) for n in ("na", "nb")))
    pairs = pairs.filter((100 + percent) * (F.col("overlap") + rest) >= percent * (F.col("na") + F.col("nb")))
    many = shared.filter("alone is not null").select(F.col("least").alias("block"), F.col("alone").alias("doc"))
    return (pairs.select(F.col("a").alias("block"), F.explode(F.array("a", "b")).alias("doc"))
            .unionByName(many).distinct())


def _grid(members: DataFrame) -> DataFrame:
    """Cut blocks above ``BLOCK_DOCS`` into parts; every two parts of a block meet in one cell."""
    large = (members.groupBy("block").count().filter(F.col("count") > BLOCK_DOCS)
             .select("block", F.ceil(F.col("count") / (BLOCK_DOCS // 2)).cast("int").alias("parts")))
    cut = members.join(large, "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int")
    return (cut.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("doc", F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))


def block_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all similar sets of one block: each document with the first of its group.

    One row of the matrix product gives a document's overlap with all others.  Jaccard distance is a
    metric, so documents close to that row's and far from everything outside its group need no row.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    group, open_rows = np.arange(len(ids)), np.ones(len(ids), bool)
    marked = np.zeros(codes.max() + 1, bool)
    while open_rows.any():
        row = int(np.argmax(open_rows))
        own = codes[starts[row] : starts[row] + sizes[row]]
        marked[own] = True
        overlap = np.add.reduceat(marked[codes], starts, dtype=np.int64)
        marked[own] = False
        union = sizes + sizes[row] - overlap
        joined = np.unique(group[100 * overlap >= percent * union])
        group[np.isin(group, joined)] = joined[0]
        open_rows[row] = False
        outside = group != group[row]
        if not outside.any():
            break
        distance = 1 - overlap / union
        open_rows &= outside | (distance >= distance[outside].min() - (1 - percent / 100) - 1e-9)
    linked = group != np.arange(len(ids))
    return ids[linked], ids[group[linked]]


def _links(docs: DataFrame, cells: DataFrame, width: int, percent: int) -> DataFrame:
    """Multiply each cell over whole sets; returns links (a, b)."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:  # an id can also stand on a row without words, which links with nothing
            held = [s.tobytes() or None for s in shingle_sets(batch["text"], width)]
            yield {"doc": batch["doc"], "grams": pa.array(held, pa.binary())}

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for cell in sorted_groups(batches, "cell"):
            if cell.num_rows > 1:
                sets = [np.frombuffer(s, np.uint64) for s in cell["grams"].to_pylist()]
                a, b = block_links(cell["doc"].to_numpy(), sets, percent)
                if len(a):
                    yield {"a": a, "b": b}

    wanted = written(cells.select("doc").distinct(), "candidates")
    sets = arrow_map(by_ids(docs, wanted, ["doc"], "left_semi").select("doc", "text"), whole, "doc long, grams binary").filter("grams is not null")
    met = by_ids(sets, cells, ["doc"], "inner").select("cell", "doc", "grams")
    return arrow_map(met.repartition("cell").sortWithinPartitions("cell"), multiply, "a long, b long")


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: ``id_col``, ``n_shingles`` (distinct n-grams) and ``component_id``,
    the smallest id that the document reaches through links, its own included.  Words are separated
    by ASCII white space and A-Z are lower-cased.  A text with fewer words than ``width`` counts as one
    n-gram; texts without words, null ones included, link with nothing.  Rows with a null id keep a
    null ``component_id``; rows that repeat an id share one component.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    summary = written(set_summary(rows, width), "set-sizes")
    # Documents with equal sets are one node, named by the smallest id.
    named = summary.filter("n > 0 and doc is not null")
    first = named.groupBy("s1", "s2").agg(F.min("doc").alias("first"))
    copies = written(named.join(first, ["s1", "s2"]).filter("doc > first").select("doc", "first").distinct(), "copies")
    # An id that stands on several rows keeps all of them; only ids whose every row is a copy are left out.
    single = named.groupBy("doc").agg(F.count("*").alias("rows")).filter("rows = 1").select("doc")
    distinct_rows = by_ids(rows, written(copies.select("doc").join(single, "doc", "left_semi"), "copied"), ["doc"], "left_anti")

    frequent = spark.sparkContext.broadcast(_frequent(distinct_rows, width))
    members = written(_candidate_blocks(_postings(distinct_rows, width, percent, frequent), percent), "blocks")
    links = _links(distinct_rows, written(_grid(members), "cells"), width, percent)
    links = links.unionByName(copies.select(F.col("doc").alias("a"), F.col("first").alias("b")))
    found = components(links)
    return (summary.join(found, summary["doc"] == found["id"], "left")
            .select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc").alias("component_id")))


def run_ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: five-word n-grams, similarity 0.8 or more."""
    return ngram_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
