"""Quality rules: base checks, then robust multivariate outliers per language and source.

Each text is reduced to a few counts.  Texts that pass the base checks give a vector of
transformed statistics.  For every language and source, the minimum covariance
determinant estimate finds the centre and spread of the tightest half: start from a centre,
keep the nearest half, take its mean and covariance, measure all again, and repeat until the
determinant stops falling.  The medians and a few documents serve as starts, and the smallest
determinant wins, so junk does not shift the estimate while it is the smaller part of a
group.  A document is kept if its squared Mahalanobis distance is within a limit; one in
10,000 normal vectors of four statistics is beyond the default.

Too few documents say nothing about what is usual in a group.  Those of a small group are judged by
the estimate of their whole language, and those of a small language by that of all documents.

Spreads have a floor per statistic, the noise of measuring a short text.  It keeps the estimate
regular where most texts agree exactly.  The bars of tables and the marks of lists, headings and
quotes are markup, neither words nor symbols to the statistics.

Everything is DataFrame expressions: texts are read once, and the steps run on the table of counts.

Defined results: a null text has no words.  Null languages and sources are values of their own.
A document alone in the table is its own centre and is kept if the base checks pass.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmawatch.llm.staging import staged

SPACE = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
#: Bars that stand alone, and marks of lists, quotes and headings at the start of a line.
MARKUP = r"(?m)(?<![^ \t\n])\|(?![^ \t\r\n])|^[ \t]*(?:[*>]|#{1,6})(?=[ \t])"
WINDOW = 8
#: Share of a group that the robust estimate rests on, and what its covariance must be scaled by
#: to fit a normal distribution of four statistics.
CORE, CONSISTENCY = 0.5, 2.109
#: Documents that a group's own estimate needs: ten for each statistic.
LEAST_DOCUMENTS = 40
#: Documents per group that serve as starts, besides the medians.
START_DOCUMENTS = 5
#: A determinant (as the logarithm of its root) that falls by less than this has stopped falling.
LEAST_FALL = 1e-3
#: Parts that each group is dealt to when it meets its estimate, so a large group is never one task.
SALTS = 32
#: Each statistic and its least spread: how far the mean length of 60 words varies by chance, one symbol
#: in 20 words, a few words of a repeated phrase in 100, and one copied line in ten.
STATISTICS = {"word_length": 0.3, "symbols": 0.4, "repeated": 0.03, "copied_lines": 0.05}
#: The 0.9999 quantile of the chi-square distribution with one degree of freedom per statistic.
LIMIT = 23.51


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that stand in the text twice or more."""
    def covered(hashes: Column) -> Column:
        in_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(in_order, lambda s: F.filter(s, lambda x, i: x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"])))
        places = F.sort_array(F.transform(starts, lambda x: x["i"]))
        # Each window adds the words that the one before it has not covered.
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda a, p: F.struct(
            (a["n"] + F.least(p - a["last"], F.lit(WINDOW))).alias("n"), p.alias("last")))["n"]

    word_hashes = F.transform(words, lambda w: F.xxhash64(w))
    hashes = _let(word_hashes, lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW))))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def text_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The counts that all rules rest on, with each document's ``lang`` and ``source``."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", SPACE), "")
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (rows.withColumns({"words": words, "lines": lines})
            .select("doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.length(F.regexp_replace("text", NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
                    F.length(F.regexp_replace(F.regexp_replace("text", MARKUP, ""), NOT_SYMBOLS, "")).cast("long").alias("n_odd_symbols"),
                    F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    _repeated_words(F.col("words")).cast("long").alias("n_repeat_words")))


def _vectors(counts: DataFrame) -> DataFrame:
    words, markup = F.col("n_words"), F.col("n_symbols") - F.col("n_odd_symbols")
    # Constants in the divisors keep one event in a short text from weighing like many in a long one.
    return counts.withColumns({
        "group": F.concat(F.coalesce("lang", F.lit("\1")), F.lit("\0"), F.coalesce("source", F.lit("\1"))),
        "salt": F.pmod(F.xxhash64("doc_id", "word_chars"), F.lit(SALTS)).cast("int"),
        "word_length": (F.col("word_chars") - markup) / F.greatest(words - markup, F.lit(1)),
        "symbols": F.log1p(20 * F.col("n_odd_symbols") / (words + 20)),
        "repeated": F.col("n_repeat_words") / (words + 100),
        "copied_lines": F.col("n_dup_lines") / (F.col("n_lines") + 10)})


def _judging_groups(rows: DataFrame) -> DataFrame:
    """For every ``group`` the group whose estimate ``judges`` it, and all those that it ``teaches``."""
    sizes = rows.groupBy("group", F.coalesce("lang", F.lit("\1")).alias("lang")).agg(F.count("*").alias("n"))
    langs = sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"), F.min("n").alias("least"))
    any_small = not langs.where(F.col("n_lang") < LEAST_DOCUMENTS).isEmpty()
    large, large_lang = F.col("n") >= LEAST_DOCUMENTS, F.col("n_lang") >= LEAST_DOCUMENTS
    language, everything = F.concat("lang", F.lit("\0\0")), F.lit("\0\0")
    teaches = F.array(F.when(large, F.col("group")), F.when(large_lang & (F.col("least") < LEAST_DOCUMENTS), language), everything if any_small else F.lit(None))
    return sizes.join(langs, "lang").select("group", F.when(large, F.col("group")).when(large_lang, language).otherwise(everything).alias("judges"),
                                            F.array_compact(teaches).alias("teaches"))


def _estimate(rows: DataFrame) -> DataFrame:
    """Per group and start the mean and the lower triangular root of the covariance of ``rows``, the
    logarithm ``spread`` of the root's determinant, and the spread ``before``."""
    names = list(STATISTICS)
    out = rows.groupBy("group", "start").agg(F.first("before").alias("before"), *[F.avg(a).alias(f"mean_{a}") for a in names], *[
        F.covar_pop(a, b).alias(f"cov_{i}{j}") for i, a in enumerate(names) for j, b in enumerate(names[:i + 1])])
    for i, a in enumerate(names):
        for j in range(i + 1):
            value = CONSISTENCY * F.col(f"cov_{i}{j}") - sum((F.col(f"root_{i}{k}") * F.col(f"root_{j}{k}") for k in range(j)), F.lit(0.0))
            # The floor is added to the variances, so every root on the diagonal is at least the floor.
            root = F.sqrt(F.greatest(value, F.lit(0.0)) + STATISTICS[a] ** 2) if i == j else value / F.col(f"root_{j}{j}")
            out = out.withColumn(f"root_{i}{j}", root)
    spread = sum((F.log(f"root_{i}{i}") for i in range(len(names))), F.lit(0.0))
    return out.withColumn("spread", spread).drop(*[f"cov_{i}{j}" for i in range(len(names)) for j in range(i + 1)])


def _measured(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """``rows`` with their squared ``distance`` from each estimate of their group, its ``start`` and its spread as ``before``."""
    solved: list[Column] = []
    for i, a in enumerate(STATISTICS):
        rest = F.col(a) - F.col(f"mean_{a}") - sum((F.col(f"root_{i}{k}") * z for k, z in enumerate(solved)), F.lit(0.0))
        solved.append(rest / F.col(f"root_{i}{i}"))
    return _met(rows, estimate.drop("before")).select(
        *rows.columns, "start", F.col("spread").alias("before"), sum((z * z for z in solved), F.lit(0.0)).alias("distance"))


def _met(rows: DataFrame, by_group: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with the rows of their group, and of equal ``keys``, in ``by_group``."""
    dealt = by_group.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(dealt, ["group", "salt", *keys])


def _starts(rows: DataFrame) -> DataFrame:
    """Estimates to start from: centres at each group's medians and at a few of its documents, spreads at the floor."""
    here = F.struct(*[F.col(a).cast("double").alias(a) for a in STATISTICS])
    medians = F.struct(*[F.percentile_approx(F.col(a).cast("double"), 0.5, 1000).alias(a) for a in STATISTICS])
    documents = [F.min_by(here, F.struct(F.xxhash64("doc_id", F.lit(i)), here)) for i in range(START_DOCUMENTS)]
    centres = rows.groupBy("group").agg(F.array(medians, *documents).alias("centres")).select("group", F.posexplode("centres").alias("start", "centre"))
    return centres.select("group", "start", F.lit(None).cast("double").alias("before"), *[F.col(f"centre.{a}").alias(f"mean_{a}") for a in STATISTICS], *[
        F.lit(floor if i == j else 0.0).alias(f"root_{i}{j}") for i, floor in enumerate(STATISTICS.values()) for j in range(i + 1)],
        F.lit(float("inf")).alias("spread"))


def robust_estimate(rows: DataFrame) -> DataFrame:
    """The minimum covariance determinant estimate of each ``group``."""
    falling, found = staged(_starts(rows), "quality-centres"), []
    while not found or not falling.isEmpty():
        measured = _measured(rows, falling)
        cut = measured.groupBy("group", "start").agg(F.percentile_approx("distance", CORE, 1000).alias("cut"))
        found.append(staged(_estimate(_met(measured, cut, "start").where("distance <= cut")), "quality-centres"))
        falling = found[-1].where(F.col("spread") < F.col("before") - LEAST_FALL)
    every = reduce(DataFrame.unionByName, found)
    best = every.groupBy("group").agg(F.min_by(F.struct(*[c for c in every.columns if c != "group"]), F.struct("spread", "start")).alias("best"))
    return staged(best.select("group", "best.*"), "quality-centres")


def judge(docs: DataFrame, limit: float = LIMIT, **columns: str) -> DataFrame:
    """Per document its counts, ``base_failed``, the squared ``distance`` (null if the base checks failed) and ``kept``."""
    counts = staged(text_counts(docs, **columns).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))), "text-counts")
    vectors = _vectors(counts.where(~F.col("base_failed")))
    passed = staged(_met(vectors, _judging_groups(vectors)), "text-vectors")
    estimate = robust_estimate(passed.withColumn("group", F.explode("teaches")).drop("teaches", "judges"))
    judged = _measured(passed.withColumn("group", F.col("judges")), estimate).select(*counts.columns, "distance")
    failed = counts.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return judged.unionByName(failed).drop("n_odd_symbols").withColumn("kept", F.coalesce(F.col("distance") <= limit, F.lit(False)))
