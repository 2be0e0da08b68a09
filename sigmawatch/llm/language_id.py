"""Language identification with error-correcting output codes.

Every language gets a codeword, a row of a Hadamard matrix, so any two
codewords differ in about half their bits.  One binary classifier per bit,
a log-odds table over byte trigrams, predicts that bit from the text.  Decoding
adds up the weighted logistic loss of each codeword against the predicted bits and
takes the language with the smallest loss; a close runner-up is flagged as ambiguous.

Training counts trigrams per language over all labelled rows in Spark.  Only
the summed counts (languages x ``2 ** BUCKET_BITS`` at most) reach the driver.

Defined results: a text that is null or has no letter is ``und`` with score 0,
as is every text when no labelled row has a letter.  With one known language,
all other texts get that language with score 1.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BITS = 14
UNKNOWN = "und"
#: Trigrams are not independent: beyond this many, more of them add little evidence.
EVIDENCE_SCALE = 64
#: The best language must lead the next by this much of the score.
AMBIGUOUS_LEAD = 0.2
#: Trigrams are taken from pieces of this many bytes, so a huge text needs little memory.
PIECE_BYTES = 1 << 22

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the hashed byte trigrams around every letter byte of the lower-cased text."""
    raw = b"\0" + text.lower().encode("utf-8", "replace") + b"\0"
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for start in range(0, len(raw) - 2, PIECE_BYTES):
        b = _LETTERS[np.frombuffer(raw, np.uint8, min(PIECE_BYTES + 2, len(raw) - start), start)]
        grams = ((b[:-2] << 16) | (b[1:-1] << 8) | b[2:])[b[1:-1] != 0]
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS),
                              minlength=1 << BUCKET_BITS)
    return counts


def codewords(n_languages: int) -> np.ndarray:
    """One row of +1/-1 bits per language; columns that do not split the languages are left out."""
    order = 1 << max(1, int(n_languages).bit_length())
    rows, cols = np.arange(1, n_languages + 1)[:, None], np.arange(order)[None, :]
    code = 1 - 2 * (np.bitwise_count(rows & cols).astype(np.int64) & 1)
    return code[:, np.abs(code.sum(axis=0)) < n_languages]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    code: np.ndarray  # languages x bits, +1 or -1
    log_odds: np.ndarray  # trigram buckets x bits
    bit_weight: np.ndarray  # how far each bit's classifier keeps its two sides apart

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its score from 0 to 1 and whether another comes close."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, False
        counts = trigram_counts(text)
        n = counts.sum()
        seen = np.flatnonzero(counts)
        bits = (counts[seen] @ self.log_odds[seen]) / (1 + n / EVIDENCE_SCALE)
        loss = np.logaddexp(0, -self.code * bits) @ self.bit_weight
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        first = int(share.argmax())
        lead = share[first] - np.delete(share, first).max(initial=0)
        return self.languages[first], float(share[first]), bool(lead < AMBIGUOUS_LEAD)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py()
            if has_letter(text):
                totals[lang] += trigram_counts(text)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()),
                                          "bucket": pa.array(seen, pa.int32()),
                                          "n": pa.array(counts[seen], pa.int64())})


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit a model on every row of ``labelled`` whose language is not null."""
    rows = labelled.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = (rows.mapInArrow(_count_batches, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    return model_from_counts(counts["lang"].to_numpy(), counts["bucket"].to_numpy(), counts["n"].to_numpy())


def model_from_counts(lang: np.ndarray, bucket: np.ndarray, n: np.ndarray) -> LanguageModel:
    languages = tuple(sorted(set(lang)))
    table = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    index = {name: i for i, name in enumerate(languages)}
    table[[index[x] for x in lang], bucket.astype(np.int64)] += n
    share = table / table.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    sides = [(code == s).astype(float).T @ share / np.maximum((code == s).sum(axis=0), 1)[:, None] for s in (1, -1)]
    log_odds = np.log(sides[0] / sides[1]).T if code.size else np.zeros((1 << BUCKET_BITS, 0))
    margin = (code * (share @ log_odds)).min(axis=0) if code.size else np.zeros(0)
    weight = np.maximum(margin, 1e-3)
    return LanguageModel(languages, code, log_odds, weight / weight.mean() if code.size else weight)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous`` added; all rows and columns stay."""
    at = docs.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()),
                 pa.array([x[2] for x in found], pa.bool_())], names=[*batch.schema.names, "lang_pred", "score", "ambiguous"])

    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("ambiguous", T.BooleanType())])
    return docs.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents, chosen by id, that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
