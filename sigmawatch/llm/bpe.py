"""Byte-level BPE encoding by speculation, and exact decoding.

Most words' BPE tokens are also what greedy longest matching finds.  So each new
word is first cut greedily, then every pair of neighbouring tokens of all new
words is checked at once: a cut is right if no merge across it would have fired
before the merges that built its two sides.  Tokens are BPE's own exactly if all
their cuts are right.  Only words with a wrong cut run the merges one by one.

A tokenizer file (the JSON format of byte-level BPE) names the vocabulary,
the merges in order, and strings with an id of their own, which are matched in
texts before anything else.

Defined results: a null text is encoded as an empty one, and an empty text has no
tokens.  Decoding gives back every text in full.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The published split pattern of this tokenizer family.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = np.iinfo(np.int64).max
#: A space at which a text cannot simply be cut, and those at which it can be if there are any.
LOOSE_SPACE = regex.compile(r" (?:\s|\Z)|\A ")
CUT = regex.compile(r"(?<=.) (?=\S)", regex.DOTALL)
#: Bytes of chunks and their ids that a worker remembers, with what an entry costs besides; beyond it
#: the memory starts afresh, which costs time only.
MEMORY_BYTES, ENTRY_BYTES = 120_000_000, 200
#: Texts are encoded in groups of about this many characters.
GROUP_CHARS = 1 << 20


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in vocabulary files: printable Latin-1
    characters for themselves, the others for the code points from 256 on, in order."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


class BytePairCodec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocab, merges = data["model"]["vocab"], [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.ids = {as_bytes(t): i for t, i in vocab.items() if t not in special}
        size = 1 + max([*vocab.values(), *special.values()])
        self.bytes_of: list[bytes] = [b""] * size
        for token, i in self.ids.items():
            self.bytes_of[i] = token
        for token, i in special.items():
            self.bytes_of[i] = token.encode()
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.prefix_keys, self.prefix_token = self._prefixes()
        # left, right and born: the merge that makes a token; single bytes are born before all merges.
        self.left = np.arange(size)
        self.right = np.arange(size)
        self.born = np.full(size, -1)
        pairs = np.array([[vocab[a], vocab[b], vocab[a + b]] for a, b in merges]).reshape(-1, 3)
        for rank in range(len(pairs) - 1, -1, -1):  # the first merge that makes a token counts
            a, b, made = pairs[rank]
            self.left[made], self.right[made], self.born[made] = a, b, rank
        self.made = pairs[:, 2]
        self.byte_ids = np.array([self.ids.get(bytes([b]), 0) for b in range(256)])
        # A longer token that no merge makes is never BPE's.
        self.unbuilt = (self.born < 0) & (np.array([len(t) for t in self.bytes_of]) > 1)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = np.append(keys[order], NEVER), np.append(order, NEVER)
        self.chunks: dict[str, bytes] = {}
        self.remembered = 0

    def greedy(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens by longest match from the left, for all words side by side, and how many each has.

        The longest token at every byte comes from one walk down the tree of the
        vocabulary's prefixes; the words' tokens then follow by stepping from end to end.
        """
        text = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(text))
        longest, token = np.ones(len(text), np.int64), self.byte_ids[text]
        at, node, depth = np.arange(len(text)), text.astype(np.int64), 1
        while len(at := at[more := left[at] > depth]):
            keys = node[more] << 8 | text[at + depth]
            found = np.searchsorted(self.prefix_keys, keys)
            there = self.prefix_keys[found] == keys
            at, node, depth = at[there], found[there] + 256, depth + 1
            ids = self.prefix_token[node - 256]
            longest[at[ids >= 0]], token[at[ids >= 0]] = depth, ids[ids >= 0]
        steps, starts, here = longest.tolist(), [], 0
        while here < len(steps):
            starts.append(here)
            here += steps[here]
        starts = np.array(starts, np.int64)
        return token[starts], np.diff(np.searchsorted(starts, ends), prepend=0)

    def _prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        """The tree of all prefixes of tokens: each node's key is its parent and its last
        byte, in ascending order, with the token that ends there or -1.  Nodes below 256
        are the single bytes; node 256 + i has the i-th key."""
        by_length: dict[int, set[bytes]] = {}
        for t in self.ids:
            for n in range(2, len(t) + 1):
                by_length.setdefault(n, set()).add(t[:n])
        number = {bytes([b]): b for b in range(256)}
        keys, tokens = [], []
        for n in sorted(by_length):  # parents of one length are numbered in order, and so are their children
            for prefix in sorted(by_length[n], key=lambda x: (number[x[:-1]], x[-1])):
                number[prefix] = 256 + len(keys)
                keys.append(number[prefix[:-1]] << 8 | prefix[-1])
                tokens.append(self.ids.get(prefix, -1))
        return np.array([*keys, NEVER]), np.array([*tokens, -1])

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE leaves the cut between tokens ``a[i]`` and ``b[i]`` alone.

        Both tokens are taken apart backwards in time along the cut.  ``a_ends`` and
        ``b_ends`` say when the parts now at the cut are merged into larger ones.
        A merge across the cut at rank r beats those merges if r comes earlier; at
        the same rank the leftmost pair goes first, so it also beats an equal one
        on its right.
        """
        good = np.ones(len(a), bool)
        live = np.arange(len(a))
        a, b = a.copy(), b.copy()
        a_ends, b_ends = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(live):
            rank = self.ranks(a, b)
            fires = (rank < a_ends) & (rank <= b_ends) & (rank != NEVER)
            good[live[fires]] = False
            born_a, born_b = self.born[a], self.born[b]
            more = ~fires & ((born_a >= 0) | (born_b >= 0))
            live, a, b, a_ends, b_ends, born_a, born_b = (x[more] for x in (live, a, b, a_ends, b_ends, born_a, born_b))
            # Of equal merges the left one happened first, so the right one is undone first.
            undo_a = born_a > born_b
            a_ends, b_ends = np.where(undo_a, born_a, a_ends), np.where(undo_a, b_ends, born_b)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return good

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair, NEVER where there is none."""
        keys = a << 32 | b
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def merged(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens by running the merges on all words side by side, and how many each word has.

        In each step every word applies its earliest merge wherever it fits, from the
        left.  Later merges rank behind it, as they were learnt from its result.
        """
        parts = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = [(owner[:0], parts[:0])]
        while len(parts):
            rank = np.full(len(parts), NEVER)
            rank[:-1] = np.where(owner[1:] == owner[:-1], self.ranks(parts[:-1], parts[1:]), NEVER)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(parts)))
            over = best == NEVER
            done.append((owner[over], parts[over]))
            parts, owner, rank, best = (x[~over] for x in (parts, owner, rank, best))
            here = np.flatnonzero(rank == best)
            # In a run such as "aaa" the pairs overlap: every second one merges.
            run = np.diff(here, prepend=-2) != 1
            here = here[(np.arange(len(here)) - np.maximum.accumulate(np.where(run, np.arange(len(here)), 0))) % 2 == 0]
            parts[here] = self.made[rank[here]]
            keep = np.ones(len(parts), bool)
            keep[here + 1] = False
            parts, owner = parts[keep], owner[keep]
        owner, parts = (np.concatenate(x) for x in zip(*done, strict=True))
        return parts[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def tokens(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word: speculate, verify, and merge where the guess was wrong."""
        flat, sizes = self.greedy(words)
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = owner[1:] == owner[:-1]
        wrong = np.zeros(len(words), bool)
        wrong[owner[1:][inside][~self.compatible(flat[:-1][inside], flat[1:][inside])]] = True
        wrong[owner[self.unbuilt[flat]]] = True
        out = _packed(flat, sizes)
        again = np.flatnonzero(wrong).tolist()
        for i, ids in zip(again, _packed(*self.merged([words[i] for i in again])), strict=True):
            out[i] = ids
        return out

    def learn(self, chunks: list[str]) -> None:
        """Remember the ids of new chunks, each a space and what follows it up to the next one."""
        split = [WORD.findall(" " + c) for c in chunks]
        words = list({w for ws in split for w in ws})
        known = dict(zip(words, self.tokens([w.encode() for w in words]), strict=True)).__getitem__
        ids = [b"".join(map(known, ws)) for ws in split]
        self.chunks.update(zip(chunks, ids, strict=True))
        self.remembered += sum(4 * len(c) + len(i) + ENTRY_BYTES for c, i in zip(chunks, ids, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers.

        A word never reaches over a space that follows other characters and comes before
        one that is not white space.  Texts are cut there, and each chunk is encoded once.
        """
        plain: list[str] = []  # the parts of texts between special strings
        layout = []
        for text in texts:
            parts = self.special_split.split(text) if self.special_split else [text]
            layout.append(parts[1::2])
            plain += parts[::2]
        heads, rests = [], []
        for part in plain:
            head, *rest = part.split(" ") if not LOOSE_SPACE.search(part) else CUT.split(part)
            heads.append(head)
            rests.append(rest)
        if self.remembered > MEMORY_BYTES:
            self.chunks, self.remembered = {}, 0
        if new := list({c for rest in rests for c in rest if c not in self.chunks}):
            self.learn(new)
        split = [WORD.findall(head) for head in heads]
        words = list({w for ws in split for w in ws})
        head_ids = dict(zip(words, self.tokens([w.encode() for w in words]), strict=True)).__getitem__
        known = self.chunks.__getitem__
        ids = iter([b"".join([*map(head_ids, ws), *map(known, rest)]) for ws, rest in zip(split, rests, strict=True)])
        return [next(ids) + b"".join(self.special[s].to_bytes(4, "little") + next(ids) for s in special) for special in layout]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _packed(flat: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    packed, ends = flat.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
    return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]


@lru_cache(maxsize=2)
def _codec(spec: str) -> BytePairCodec:
    """One codec for each worker process, kept across its tasks."""
    return BytePairCodec(spec)


def _grouped(texts: pa.Array) -> Iterator[list[str]]:
    group, size = [], 0
    for t in texts:
        group.append(t.as_py() or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def read_tokenizer(spark, path: str) -> str:
    """The text of a tokenizer file: from this machine if it is there, else through Spark."""
    try:
        with open(path, encoding="utf-8") as file:
            return file.read()
    except FileNotFoundError:
        return spark.read.text(path, wholetext=True).first()[0]


def encode(docs: DataFrame, spec: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and ``ids``, its tokens as little-endian 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            at = 0
            for group in _grouped(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(group)), pa.array(codec.encode(group), pa.binary())],
                                                 names=["doc_id", "ids"])
                at += len(group)

    return _two_columns(docs, doc_id, text).mapInArrow(run, f"doc_id {_type(docs, doc_id)}, ids binary")


def decode(tokens: DataFrame, spec: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The given ``ids`` and their ``text`` for every row; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([codec.decode(i.as_py() or b"") for i in batch.column(1)], pa.string())],
                                             names=["doc_id", "ids", "text"])

    return _two_columns(tokens, doc_id, ids).mapInArrow(run, f"doc_id {_type(tokens, doc_id)}, ids binary, text string")


def _two_columns(df: DataFrame, first: str, second: str) -> DataFrame:
    return df.select(F.col(first).alias("doc_id"), F.col(second).alias("value"))


def _type(df: DataFrame, column: str) -> str:
    return df.select(F.col(column)).schema[0].dataType.simpleString()
