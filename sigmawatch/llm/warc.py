"""Deterministic WARC archives, written in shards and read back.

Records are sorted by id and cut into shards at fixed ids, which follow from the ids
themselves: the total size gives the number of shards, and a hash picks the ids whose
quantiles are the cuts.  The same pages so give the same files, byte for byte.  A task
writes its shards in order and starts a new file when the compressed size is reached.

A file is written under a temporary name and renamed when it is complete, so a task
that is lost or runs twice leaves either nothing or the same file.  The manifest,
written last, lists the files that belong to the archive; readers open no others.

Payloads that occur more than once are stored once, in the record with the largest id;
the others become revisits that refer to it and keep the payload's length and digest.

The archive folder can be a path or a URI of any store that pyarrow opens.

Defined results: a null page is an empty payload.  Rows that repeat an id and a payload play the same role.
Rows with a null id are always stored in full, spread over the shards by their content.  Line breaks in a URL are percent-encoded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.llm.staging import staged

#: Payload bytes of a shard, and ids drawn for each to place the cuts.
SHARD_BYTES, IDS_PER_SHARD = 32 << 20, 50
#: The most ids that are ever drawn; archives beyond that many shards have larger ones.
MOST_IDS = 1_000_000
MANIFEST_TYPE = "file string, shard long, part int, records long, bytes long, sha256 string"
RECORD_TYPE = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
RECORD_SCHEMA = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
#: Records handed on at a time, by their number and bytes.
BATCH_RECORDS, BATCH_BYTES = 1000, 8 << 20


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(kind: str, date: str, content_type: str, block: bytes, *fields: tuple[str, str | None]) -> bytes:
    """One WARC record with its length and block digest."""
    head = [("WARC-Type", kind), ("WARC-Date", date), *fields, ("WARC-Block-Digest", f"sha1:{sha1_base32(block)}"),
            ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head if value is not None)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def page_record(page_id, url: str | None, payload: bytes, refers_to, date: str, size: int, digest: str) -> bytes:
    """A response with its payload, or a revisit with only the headers of one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = refers_to is not None
    return record_bytes(
        "revisit" if revisit else "response", date, "application/http; msgtype=response", http if revisit else http + payload,
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Target-URI", url and url.replace("\r", "%0D").replace("\n", "%0A")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit else None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None))


class _ShardWriter:
    """Writes one shard's records to files of a bounded compressed size."""

    def __init__(self, folder: str, shard: int, max_bytes: int, date: str, level: int):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.shard, self.max_bytes, self.date, self.level = shard, max_bytes, date, level
        self.part, self.file, self.done = 0, None, []

    def add(self, record: bytes) -> None:
        if self.file is None:
            self.temporary = f"{self.root}/.{uuid.uuid4().hex}.tmp"
            self.file, self.size, self.records, self.sha = self.store.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha256()
            info = b"format: WARC File Format 1.1\r\n"
            self._put(record_bytes("warcinfo", self.date, "application/warc-fields", info, ("WARC-Record-ID", f"<urn:file:{self.shard}:{self.part}>")))
        self._put(record)
        self.records += 1
        if self.size >= self.max_bytes:
            self.close()

    def _put(self, record: bytes) -> None:
        packed = gzip.compress(record, self.level, mtime=0)
        self.file.write(packed)
        self.sha.update(packed)
        self.size += len(packed)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
            name = f"shard-{self.shard:06d}-{self.part:04d}.warc.gz"
            self.store.move(self.temporary, f"{self.root}/{name}")
            self.done.append((name, self.shard, self.part, self.records, self.size, self.sha.hexdigest()))
            self.part, self.file = self.part + 1, None


def _revisits(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Ids whose payload is stored with a larger id, and that id."""
    hashed = staged(rows.where(F.octet_length("html") >= min_bytes).select("page_id", F.sha2("html", 256).alias("same")), "payload-hashes")
    stored = hashed.groupBy("same").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first")).where("first < refers_to")
    return hashed.join(stored, "same").where("page_id < refers_to").select("page_id", "same", "refers_to").distinct()


def _cuts(rows: DataFrame) -> np.ndarray:
    """The ids at which shards begin, after the first one."""
    total = rows.agg(F.sum(F.octet_length("html") + 1)).first()[0] or 0
    shards = min(-(-total // SHARD_BYTES), MOST_IDS // IDS_PER_SHARD)
    if shards < 2:
        return np.array([])
    drawn = rows.select("page_id").where("page_id is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(int(shards) * IDS_PER_SHARD)
    ids = np.sort(drawn.toPandas()["page_id"].to_numpy())
    return np.unique(ids[len(ids) * np.arange(1, shards) // shards]) if len(ids) else ids


def write_archive(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", max_file_bytes: int = 8 << 20, min_revisit_bytes: int = 0,
                  level: int = 5, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Write ``pages`` to ``folder``, which must be new, and return the manifest."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(page), F.lit("")).alias("html"))
    cuts = _cuts(rows)

    @F.pandas_udf("long")
    def shard(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        out = np.zeros(len(ids), np.int64)
        if len(cuts):
            out[known] = np.searchsorted(cuts, ids.to_numpy()[known], "right")
        return pd.Series(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            for number, i, link, text, refers_to, size in zip(*[c for c in batch.columns], strict=True):
                if writer is None or writer.shard != number.as_py():
                    if writer:
                        writer.close()
                        done += writer.done
                    writer = _ShardWriter(folder, number.as_py(), max_file_bytes, date, level)
                payload = text.as_py().encode("utf-8", "replace")
                writer.add(page_record(i.as_py(), link.as_py(), payload, refers_to.as_py(), date, size.as_py(), sha1_base32(payload)))
        if writer:
            writer.close()
            done += writer.done
        yield pa.RecordBatch.from_pylist([dict(zip(MANIFEST_SCHEMA.names, x, strict=True)) for x in done], MANIFEST_SCHEMA)

    r, v = rows.alias("r"), staged(_revisits(rows, min_revisit_bytes), "revisits").alias("v")
    same = (F.col("r.page_id") == F.col("v.page_id")) & (F.sha2("r.html", 256) == F.col("v.same"))
    records = (r.join(v, same, "left")
               .select(F.when(F.col("r.page_id").isNull(), F.pmod(F.xxhash64("url", "html"), F.lit(len(cuts) + 1))).otherwise(shard(F.col("r.page_id"))).alias("shard"), F.col("r.page_id").alias("id"), "url", "html", "refers_to",
                       F.octet_length("html").cast("long").alias("size"))
               .repartition(4 * (len(cuts) + 1), "shard").sortWithinPartitions("shard", "id", "url", "html"))
    return staged(records.mapInArrow(run, MANIFEST_TYPE), "manifest")


MANIFEST_SCHEMA = pa.schema([("file", pa.string()), ("shard", pa.int64()), ("part", pa.int32()), ("records", pa.int64()),
                             ("bytes", pa.int64()), ("sha256", pa.string())])


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers, names in lower case, and the block of every record of an uncompressed stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        yield head, stream.read(int(head["content-length"]))


def _page_row(head: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    named = lambda key: head[key].removeprefix("<urn:page:").removesuffix(">") if key in head else None
    if head["warc-type"] == "revisit":
        sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size, digest, payload = int(sizes[0]), head["warc-payload-digest"].removeprefix("sha1:"), None
    else:
        size, digest = len(payload), sha1_base32(payload)
    return named("warc-record-id") or None, head.get("warc-target-uri"), head["warc-type"], named("warc-refers-to"), size, digest, payload


def read_archive(spark: SparkSession, folder: str, manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """The page records of the files in ``manifest``.  Lengths and digests of responses are taken from
    their payloads, those of revisits from their headers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        rows, size = [], 0
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as plain, io.BufferedReader(plain, 1 << 18) as stream:
                    for head, block in parse_records(stream):
                        if head["warc-type"] in ("response", "revisit"):
                            row = _page_row(head, block)
                            rows.append(row if with_payload else (*row[:-1], None))
                            size += len(block) * with_payload
                            if len(rows) >= BATCH_RECORDS or size >= BATCH_BYTES:
                                yield _record_batch(rows)
                                rows, size = [], 0
        yield _record_batch(rows)

    # A file is one unit of work, whatever the number of partitions of the manifest.
    return manifest.select("file").repartition(max(1, min(manifest.count(), 10_000)), "file").mapInArrow(run, RECORD_TYPE)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(RECORD_SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RECORD_SCHEMA, strict=True)], schema=RECORD_SCHEMA)
