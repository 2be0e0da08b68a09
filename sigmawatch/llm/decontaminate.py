"""Benchmark decontamination with a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words.  A document can only hold a
window if it holds each of the window's words, so one necessary word is enough to
find all candidates: the prefix of the window's words in order of rarity.  Its
place in the window says where a match must begin and end in the document, and
candidates that pass these bounds are compared with the window word by word.

Words are runs of digits, a-z and all characters beyond ASCII, after A-Z is
lower-cased.  An item shorter than a window is one window of its own length.

Documents are never shuffled by word.  The benchmark side is broadcast in blocks of a
bounded number of windows, so a benchmark of any size runs, in more passes.

Defined results: a null text has no words and no hits.  Items without words match nothing.
Items with a null id count as hits but are not listed.  Repeated rows each get the full result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmawatch.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything between words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows of the benchmark side that are broadcast at a time; each holds a window of a few words.
BLOCK_ROWS = 50_000


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAP), "")


def windows(items: DataFrame, size: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct ``window`` word lists of all items, with the ids of the ``items`` they are from."""
    w = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(1)))
    return (items.select(F.col(item_id).cast("string").alias("item_id"), words(F.col(text)).alias("words")).where(F.size(w) > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice(w, i, size))).alias("window"))
            .groupBy("window").agg(F.array_sort(F.collect_set("item_id")).alias("items")))


def _blocks(table: DataFrame, key: str) -> Iterator[DataFrame]:
    """A table in parts of about ``BLOCK_ROWS`` rows, small enough to broadcast."""
    parts = -(-table.count() // BLOCK_ROWS)
    for i in range(parts):
        yield F.broadcast(table.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i))


def _union(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, frames) if frames else empty


def find_windows(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every occurrence of a benchmark ``window`` in ``docs``, a frame of ``doc_id``, ``page`` and ``words``:
    its first word's place ``start`` (from 0), the place after its last word ``stop`` and its ``items``."""
    vocabulary = staged(benchmark.select(F.explode("window").alias("word")).distinct(), "benchmark-words")
    seen = [docs.select(F.explode("words").alias("word")).join(block, "word").groupBy("word").count()
            for block in _blocks(vocabulary, "word")]
    rarity = staged(_union(seen, vocabulary.select("word", F.lit(0).cast("long").alias("count"))), "word-counts")
    # Documents must hold the whole window, so its rarest word alone is the prefix to join on.
    # A window with a word that no document has drops out here.
    places = benchmark.select("window", "items", F.posexplode("window").alias("offset", "word"))
    prefix = staged(places.join(rarity, "word").groupBy("window", "items")
                    .agg(F.min(F.struct("count", "word", "offset")).alias("rarest"), F.count("*").alias("known"))
                    .where(F.col("known") == F.size("window"))
                    .select("window", "items", F.col("rarest.word").alias("word"), F.col("rarest.offset").alias("offset")), "prefixes")
    start = F.col("at") - F.col("offset")
    found = [docs.select("doc_id", "page", "words", F.posexplode("words").alias("at", "word")).join(block, "word")
             .where((start >= 0) & (start + F.size("window") <= F.size("words")))
             .where(F.slice("words", start + 1, F.size("window")) == F.col("window"))
             .select("doc_id", "page", start.alias("start"), (start + F.size("window")).alias("stop"), "items")
             for block in _blocks(prefix, "window")]
    none = docs.where("false").select("doc_id", "page", F.lit(0).alias("start"), F.lit(0).alias("stop"),
                                      F.array().cast("array<string>").alias("items"))
    return _union(found, none)


def contamination(docs: DataFrame, items: DataFrame, window_words: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, ``n_words``, ``n_hit`` (words inside any occurrence of a window) and
    ``items`` (the ids of the items with a window in it, in string order)."""
    # The text's hash tells apart rows that share an id.
    pages = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("page"), words(F.col(text)).alias("words"))
    hits = find_windows(pages, staged(windows(items, window_words, text="text"), "windows"))
    # Spans in order of their start add what reaches beyond all spans before them.
    covered = F.aggregate(F.array_sort(F.collect_set(F.struct("start", "stop"))),
                          F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
                          lambda so_far, span: F.struct(
                              (so_far["n"] + F.greatest(span["stop"] - F.greatest(so_far["reach"], span["start"]), F.lit(0))).alias("n"),
                              F.greatest(so_far["reach"], span["stop"]).alias("reach")))["n"]
    by_page = hits.groupBy("doc_id", "page").agg(
        covered.cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    d, h = pages.select("doc_id", "page", F.size("words").cast("long").alias("n_words")).alias("d"), by_page.alias("h")
    return (d.join(h, F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.page") == F.col("h.page")), "left")
            .select("d.doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
