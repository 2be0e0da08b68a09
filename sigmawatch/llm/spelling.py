"""Groups spelling variants: words one letter apart, tied to the commonest spelling.

Every word gets an end mark and is turned into all its rotations, as in a permuterm index.  Turned so
that one letter comes last, words that differ in that letter alone share all that stands before it,
and a word without the letter is that shared part.  So neighbours meet in one sorted group, and no
two words are ever compared.  A group holds at most one word per letter of the alphabet, however
common the words are.

Defined results: a null text has no words.  Words one replaced, added or missing letter apart are
near; each near word counts once, also if the letter can be taken out at several places ("ball" and
"bal").  Time grows with the square of a word's length, memory does not.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigmawatch.llm.staging import staged

RUN = r"[A-Za-zÀ-ÿ]+"
END = "$"
#: Shared parts of more letters than this are sorted by their digest.
LONG_PART = 64
#: A word's usual form occurs at least this many times as often as the word.
COMMONER = 5


def letter_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``run`` for every unbroken run of Latin letters, with A to Z in lower case."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.regexp_extract_all(lowered, F.lit(RUN), F.lit(0))).alias("run"))


def word_counts(runs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words long and common enough to judge."""
    return (runs.where(F.length("run") >= min_letters).groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def rotations(words: DataFrame) -> DataFrame:
    """``word`` and ``n`` under each part, ``shared``, that a near word may have in common with it.

    Most rows have the rotation without its last letter, the one that may differ.  ``whole`` rows
    have the full rotation, which is the shared part of words with one letter more.  ``first`` is
    false where leaving out the letter gives the same word as leaving out an equal one before it.
    """
    word, at, size = F.col("word"), F.col("at"), F.length("word")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    head = word.substr(F.lit(1), at)
    letter = word.substr(at + 1, F.lit(1))
    full = F.struct(F.concat(word.substr(at + 1, size), F.lit(END), head).alias("shared"), F.lit(True).alias("whole"),
                    F.lit(True).alias("first"))
    part = F.struct(F.concat(word.substr(at + 2, size), F.lit(END), head).alias("shared"), F.lit(False).alias("whole"),
                    ((at == 0) | (letter != word.substr(at, F.lit(1)))).alias("first"))
    # The rotation that ends with the mark has no letter to leave out.
    rows = turned.select("word", "n", F.inline(F.when(at < size, F.array(full, part)).otherwise(F.array(full))))
    return rows.withColumn("shared", F.when(F.length("shared") > LONG_PART, F.sha2("shared", 256)).otherwise(F.col("shared")))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and its commonest near word ``best`` (``less``: its count below zero, ``word``).

    One scan of the sorted groups finds them.  Near to a word with a letter left out are all others
    of the kind, and the whole word of the group.  Counts and the first rows of a group, from the
    commonest on, say all of that, so pairs of words are never written.  Words without near ones are left out.
    """
    rows = rotations(words).withColumn("me", F.struct((-F.col("n")).alias("less"), "word"))
    group = Window.partitionBy("shared").orderBy("whole", "me").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    part, longer = ~F.col("whole"), ~F.col("whole") & F.col("first")
    scanned = rows.select(
        "word", "me", "whole", "first",
        F.count_if(part).over(group).alias("n_parts"), F.count_if(longer).over(group).alias("n_longer"),
        F.min(F.when(part, F.col("me"))).over(group).alias("best_part"),
        F.nth_value(F.when(part, F.col("me")), 2).over(group).alias("next_part"),
        F.min(F.when(longer, F.col("me"))).over(group).alias("best_longer"),
        F.min(F.when(F.col("whole"), F.col("me"))).over(group).alias("shorter"))
    other = F.when(F.col("best_part") != F.col("me"), F.col("best_part")).otherwise(F.col("next_part"))
    shorter = F.when(F.col("first"), F.col("shorter"))
    found = scanned.select(
        "word",
        F.when(F.col("whole"), F.col("n_longer")).otherwise(F.col("n_parts") - 1 + shorter.isNotNull().cast("long")).alias("near"),
        F.when(F.col("whole"), F.col("best_longer")).otherwise(F.least(other, shorter)).alias("best"))
    return found.where("near > 0").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def variants(words: DataFrame) -> DataFrame:
    """Ties every word of ``words`` (``word``, ``n``) to its usual spelling.

    Returns ``word``, ``form`` (its commonest near word if that is :data:`COMMONER` times as common,
    else null), ``root`` (the last form reached from the word, or the word), ``n``, ``n_near`` and ``form_n``.
    """
    words = staged(words.select("word", "n"), "words")
    best_n = -F.col("best.less")
    usual = best_n >= COMMONER * F.col("n")
    tied = staged(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, best_n).alias("form_n")), "spellings")
    roots = tied.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(_doublings(words)):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")), "roots")
    return tied.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _doublings(words: DataFrame) -> int:
    """How often the way to a root must be doubled: each step multiplies the count, so ways are short."""
    least, most = words.agg(F.min("n"), F.max("n")).first()
    steps = int(math.log(most / least, COMMONER) + 1e-9) if least else 0
    return math.ceil(math.log2(steps)) if steps > 1 else 0
