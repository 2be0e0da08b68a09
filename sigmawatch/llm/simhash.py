"""SimHash near-duplicates through an index in Gray order.

A fingerprint has a bit set where more than half of the text's shingle hashes
have it set.  Fingerprints are linked if they differ in few bits, and documents
are grouped by the connected components of these links.

Two fingerprints that differ in at most ``d`` bits agree on at least one of ``d + 1``
bit fields, so the upper level of the index factors out shared fields: one bucket
per field and value.  In a bucket, fingerprints are sorted by Gray rank, which
puts similar ones side by side, and cut into nodes of neighbours.  A node keeps the bits
that all its members share.  If the shared bits of two nodes already differ in more than
``d`` places, none of their members are compared.

Equal fingerprints are folded into one first.  A bucket of many fingerprints is cut
into salted parts, and every two parts meet in a task of their own.  Buckets
yield links that hold their fingerprints together, never all pairs.

Defined results: a text without words, or a null text, has fingerprint zero and is linked
like any other.  Repeated document ids keep one row per input row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmawatch.llm.components import component_ids
from sigmawatch.llm.staging import staged

HASH_SEED = 42
#: Hashes whose bits are counted at a time.
PIECE_HASHES = 1 << 16
#: Neighbours in Gray order that share a node.
NODE_SIZE = 32
#: Fingerprints of a bucket that one task compares with each other, or with as many more.
PART_SIZE = 4096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of the word shingles of ``text``, A-Z in lower case, as a signed integer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(0, len(words) - shingle_words)
    starts, ends = starts[:last + 1].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(starts), PIECE_HASHES):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[i:i + PIECE_HASHES], ends[i:i + PIECE_HASHES], strict=True)], "<u8")
        ones += _bit_counts(hashes)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, from bit 0 on."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the signed 64-bit fingerprint, for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], pa.int64())],
                names=["doc_id", "bits"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, bits long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked(codes: np.ndarray, max_distance: int) -> np.ndarray:
    """For each code the smallest index of a code reachable over links of few differing bits."""
    order = np.argsort(gray_rank(codes), kind="stable")
    sorted_codes, n = codes[order], len(codes)
    starts = np.arange(0, n, NODE_SIZE)
    low, high = np.bitwise_and.reduceat(sorted_codes, starts), np.bitwise_or.reduceat(sorted_codes, starts)
    shared = ~(low ^ high)
    label = np.arange(n)
    for node, start in enumerate(starts):
        gap = np.bitwise_count((low[node:] ^ low[node]) & shared[node:] & shared[node])
        near = (starts[node:][gap <= max_distance, None] + np.arange(NODE_SIZE)).ravel()
        near = near[near < n]
        mine = np.arange(start, min(start + NODE_SIZE, n))
        close = np.bitwise_count(sorted_codes[mine, None] ^ sorted_codes[near]) <= max_distance
        for i in np.flatnonzero(close.sum(axis=1) > 1):
            groups = label[near[close[i]]]
            if groups.min() != groups.max():
                label[np.isin(label, groups)] = groups.min()
    # Name each group by its smallest index in the order the codes came in.
    smallest = np.full(n, n)
    np.minimum.at(smallest, label, order)
    out = np.empty(n, np.int64)
    out[order] = smallest[label]
    return out


def _bucket_links(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            found = [np.empty((0, 2), np.int64)]
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(bits)], strict=True):
                if b - a > 1:
                    codes = bits[a:b]
                    to = linked(codes.view(np.uint64), max_distance)
                    moved = np.flatnonzero(to != np.arange(b - a))
                    found.append(np.stack([codes[moved], codes[to[moved]]], axis=1))
            out = np.concatenate(found)
            return pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], names=["a", "b"])

        # Rows come sorted by bucket; the last bucket of a batch may go on in the next one.
        keys, bits = np.empty((0, 2), np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, np.stack([batch.column(i).to_numpy() for i in (0, 1)], axis=1)])
            bits = np.concatenate([bits, batch.column(2).to_numpy()])
            if len(bits):
                open_from = int(np.argmax((keys == keys[-1]).all(axis=1)))
                yield links(keys[:open_from], bits[:open_from])
                keys, bits = keys[open_from:], bits[open_from:]
        yield links(keys, bits)

    return run


def fingerprint_links(codes: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect every two of the distinct ``bits`` that differ in few enough places."""
    n = max_distance + 1
    edges = [64 * i // n for i in range(n + 1)]
    fields = F.array(*[F.struct(F.lit(i).alias("field"), F.shiftrightunsigned("bits", lo).bitwiseAND((1 << (hi - lo)) - 1 if hi - lo < 64 else -1).alias("value"))
                       for i, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False))])
    rows = codes.select("bits", F.explode(fields).alias("at")).select("bits", (F.col("at.value") * n + F.col("at.field")).alias("bucket"))
    crowded = (rows.groupBy("bucket").count().where(F.col("count") > PART_SIZE)
               .select("bucket", F.ceil(F.col("count") / PART_SIZE).alias("parts")))
    # Part i of a crowded bucket takes part in the pairs (i, j) and (j, i) for every part j.
    part, parts = F.pmod(F.xxhash64("bits"), F.col("parts")), F.col("parts")
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda j: F.least(part, j) * parts + F.greatest(part, j))
    pair = F.explode(F.when(parts.isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)).alias("pair")
    tasks = rows.join(crowded, "bucket", "left").select("bucket", pair, "bits")
    return (tasks.repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
            .mapInArrow(_bucket_links(max_distance), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, ``fingerprint`` in hex and ``component_id``, the smallest id of its group."""
    codes = staged(fingerprints(docs, shingle_words, doc_id, text), "fingerprints")
    distinct = staged(codes.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = component_ids(fingerprint_links(distinct.select("bits"), max_distance))
    # Only fingerprints with links have a group; the others are alone with their copies.
    named = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_bits = named.join(smallest, "root").select("bits", "component_id")
    return (codes.join(by_bits, "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))
