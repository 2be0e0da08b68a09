"""Token counts without encoding: most words of a text are one token each.

The tokenizer splits a text into words and builds each word's tokens by merges.  For every string of
the vocabulary it is first proven, once and before any text is read, whether it comes out of its
merges as one token.  Words on that list count as one by a look-up; only the others are merged, and
their counts are remembered.

Defined results: a null or empty text has no bytes and no tokens.  Strings with an id of their own
count as one token wherever they stand.  All other columns of the input are ignored.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmawatch.llm.bpe import WORD, byte_letters

#: Characters of merged words that a worker remembers, each word counting some more for its entry.
#: Beyond it the memory starts afresh, which costs time only.
MEMORY_CHARS, ENTRY_CHARS = 100_000_000, 150
#: Texts longer than this are split word by word instead of into one list.
LONG_TEXT = 1 << 20

LETTER_OF = {byte: letter for letter, byte in byte_letters().items()}


def letters(word: str) -> str:
    """The word's UTF-8 bytes, written as in vocabulary files."""
    return word.encode().decode("latin-1").translate(LETTER_OF)


def merged_tokens(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """How many tokens are left of a word (in letters) after all merges, the earliest rule and leftmost pair first."""
    parts: list[str | None] = list(word)
    size = left = len(parts)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    waiting = [(ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)) if pair in ranks]
    heapq.heapify(waiting)
    while waiting:
        rank, i = heapq.heappop(waiting)
        j = after[i]
        if parts[i] is None or j == size or ranks.get((parts[i], parts[j])) != rank:
            continue  # an earlier merge took one of the two
        parts[i], parts[j], after[i] = parts[i] + parts[j], None, after[j]
        left -= 1
        if after[i] < size:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < size and (rank := ranks.get((parts[a], parts[b]))) is not None:
                heapq.heappush(waiting, (rank, a))
    return left


class Vocabulary:
    """What counting needs of a tokenizer file: the merges, the strings proven to be one token, and
    the strings with an id of their own."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in data["model"]["merges"]]
        self.special = sorted((t["content"] for t in data.get("added_tokens", [])), key=len, reverse=True)
        self.ranks = {pair: rank for rank, pair in reversed([*enumerate(pairs)])}
        byte_of = byte_letters()
        self.whole = []
        for token in data["model"]["vocab"].keys() - set(self.special):
            if merged_tokens(token, self.ranks) == 1:
                # Tokens that end inside a character are never words.
                word = bytes(byte_of[c] for c in token).decode("utf-8", "ignore")
                if letters(word) == token:
                    self.whole.append(word)


class WordTokens(dict):
    """The number of tokens of each word: one for whole tokens, found by merging for others."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(dict.fromkeys(vocabulary.whole, 1))
        self.vocabulary, self.remembered = vocabulary, 0

    def __missing__(self, word: str) -> int:
        count = merged_tokens(letters(word), self.vocabulary.ranks)
        self.remembered += len(word) + ENTRY_CHARS
        if self.remembered > MEMORY_CHARS:
            self.clear()
            self.update(dict.fromkeys(self.vocabulary.whole, 1))
            self.remembered = len(word) + ENTRY_CHARS
        self[word] = count
        return count

    def of_text(self, text: str) -> int:
        words = WORD.findall(text) if len(text) < LONG_TEXT else (m[0] for m in WORD.finditer(text))
        return sum(map(self.__getitem__, words))


def count_tokens(docs: DataFrame, spec: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document, for the tokenizer file's text ``spec``."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(spec))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        words = WordTokens(vocabulary)
        special = regex.compile("|".join(map(regex.escape, vocabulary.special))) if vocabulary.special else None
        for batch in batches:
            counts = []
            for value in batch.column(2):
                content = value.as_py() or ""
                parts = special.split(content) if special else [content]
                counts.append(len(parts) - 1 + sum(map(words.of_text, parts)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
