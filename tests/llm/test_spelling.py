from collections import Counter

import pytest

from sigmawatch.llm import spelling


def expected(counts):
    """Forms and near words by comparing every two words."""
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        long, short = sorted((a, b), key=len, reverse=True)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    close = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in close.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {w: (form.get(w), root(w), counts[w], len(close[w]), counts.get(form.get(w))) for w in counts}


def found(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variants(words).collect()}


@pytest.mark.parametrize("counts", [
    {"balloon": 500, "baloon": 90, "ballon": 90, "balon": 5, "bballoon": 7, "ballooon": 7, "halloon": 100, "übung": 5, "Übung": 30},
    {"a" * 70: 5, "a" * 69: 30, "a" * 69 + "b": 200, "b" + "a" * 69: 30, "a" * 64: 9, "a" * 65: 50, "a" * 63: 9},
    {"aaaaaa" + "b" * i: 5 ** (i + 1) for i in range(9)},
    {"winter": 10, "winner": 50, "dinner": 50, "sinter": 50, "inter": 50, "winters": 49},
], ids=["letters", "long words", "chain", "ties"])
def test_variants_equal_all_comparisons(spark, counts):
    assert found(spark, counts) == expected(counts)


def test_words_of_texts(spark):
    # Made-up texts: only A to Z are lowered, and anything but a Latin letter ends a word.
    docs = spark.createDataFrame([(1, "Élan ÉLAN-vital x2y Straße\nSTRAßE", "a"), (2, None, "b"), (None, "", None), (3, "élan", None)],
                                 "doc_id long, text string, run string")
    runs = spelling.letter_runs(docs)
    assert Counter(r.run for r in runs.collect()) == Counter(["Élan", "Élan", "vital", "x", "y", "straße", "straße", "élan"])
    assert {(r.word, r.n) for r in spelling.word_counts(runs, 6, 2).collect()} == {("straße", 2)}


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0
