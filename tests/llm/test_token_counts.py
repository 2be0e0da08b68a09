import os

import pytest
from tokenizers import Tokenizer

from sigmawatch.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def spec():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


# Made-up texts with what tokenizers stumble over: odd spaces, scripts without spaces, long runs, own strings.
TEXTS = [None, "", " ", "I'll don't WE'LL", "a  b \n\n x\t", "<|endoftext|>one<|endoftext|><|endoftext|>", "<|endoftext", "漢字仮名" * 900,
         "é" * 300 + " " * 40, "😀😀👩‍👩‍👧", "\x00\x01", "1234567890 ½²٣", "ab" * 4000, "plain words, plain words"]


def test_counts_equal_the_library(spark, spec):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, spec).collect()}
    library = Tokenizer.from_file(PATH)
    assert found == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}


def test_whole_tokens_are_words_of_one_token(spec):
    vocabulary, library = token_counts.Vocabulary(spec), Tokenizer.from_file(PATH)
    assert len(vocabulary.whole) > 40_000
    sample = sorted(vocabulary.whole)[::97]
    assert all(len(library.model.tokenize(token_counts.letters(w))) == 1 for w in sample)


def test_a_full_memory_changes_no_count(spec, monkeypatch):
    monkeypatch.setattr(token_counts, "MEMORY_CHARS", 400)
    words = token_counts.WordTokens(token_counts.Vocabulary(spec))
    text = " ".join(f"zyxw{i}qj" for i in range(50))
    assert words.of_text(text) == words.of_text(text) == len(Tokenizer.from_file(PATH).encode(text).ids)


def test_an_empty_table_has_no_counts(spark, spec):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id string, text string"), spec).count() == 0
