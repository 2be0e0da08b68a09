"""Page extraction, URL rules, archives and tokens."""

import base64
import fnmatch
import hashlib
import os
import random
import time

import plain
import pytest
from tokenizers import Tokenizer

from sigmawatch.llm import bpe, html_extract, url_filter, warc
from sigmawatch.session import fresh_subdir

PARAGRAPH = "These are some words of an article that go on for a while, as articles do, until they end here at last."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p></p>", ""),
    ("<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>two\n  words<p><b>un<i>closed</b></article><footer>end</footer>", "A & B\ntwo words\nunclosed"),
    ("<article><p>a</p><script>var x='</p><p>no';</script><div class='share ad'>buy</div><p>b<!-- c --></p></article>", "a\nb"),
    (f"<div id=top><a href=1>One</a></div><div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div><div class=comments><p>{PARAGRAPH}</p></div>", f"{PARAGRAPH}\n{PARAGRAPH}"),
    ("<main><p>cut in the midd", "cut in the midd"), ("<article><p title='a > b'>x</p><form><p>name</p></form><aside>y</aside>", "x"),
])
def test_main_text(page, text):
    assert html_extract.main_texts([page]) == [text]


@pytest.mark.parametrize("page, text", [
    # Inside an article a list of links goes, and a single link between paragraphs stays.
    (f"<main><ul><li><a href=1>One</a><li><a href=2>Two</a><li><a href=3>Three</a></ul><p>{PARAGRAPH}</p></main>", PARAGRAPH),
    (f"<article><p>{PARAGRAPH}</p><p><a href=x>A source</a></p><p>{PARAGRAPH}</p></article>", f"{PARAGRAPH}\nA source\n{PARAGRAPH}"),
    # A name that touches on boilerplate does not decide alone: text stays, links go.
    (f"<article><div class='share-price-report'><p>{PARAGRAPH}</p></div></article>", PARAGRAPH),
    (f"<article><p>{PARAGRAPH}</p><div class='share-price-links'><p><a>Up</a><p><a>Down</a></div></article>", PARAGRAPH),
    (f"<article><p>{PARAGRAPH}</p><div class='share-buttons'><p>Tell your friends</p></div></article>", PARAGRAPH),
])
def test_text_and_links_decide_blocks(page, text):
    assert html_extract.main_texts([page]) == [text]


@pytest.mark.parametrize("piece", ["<a ", "<a '", "<a \">", "<div></span>", "<b title=it's>x</b>", "<!--", "<script>", "<"])
def test_broken_markup_takes_time_in_proportion(piece):
    started = time.process_time()
    html_extract.main_texts([piece * (1_000_000 // len(piece))])
    assert time.process_time() - started < 20


def test_extraction_keeps_one_row_per_page(spark):
    rows = [(1, "u", "<article><p>é x</p></article>"), (1, None, None), (2, "v", "<article><p>" + "long " * 50_000)]
    got = html_extract.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.n_chars) for r in got) == [(1, 0), (1, 3), (2, 249_999)]


def test_automaton_matches_globs_over_several_words():
    rng = random.Random(3)
    globs = ["".join(rng.choice("ab*c") for _ in range(rng.randint(1, 9))).replace("**", "*") for _ in range(60)]
    texts = ["".join(rng.choice("abc") for _ in range(rng.randint(0, 12))) for _ in range(300)]
    got = url_filter.GlobAutomaton(globs).match([t.encode() for t in texts])
    assert got.tolist() == [[fnmatch.fnmatchcase(t, g) for g in globs] for t in texts]


def test_general_url_rules_cover_each_kind_of_spam_and_empty_paths(spark):
    # Made-up hosts.
    bad = ["http://casino-x.com", "http://casino-x.com?ref=1", "https://free-bets.example.com/en/1", "http://blog.adult-x.example.net/", "http://a.xxx",
           "http://pornhub.com/a", "http://www.bet365.com", "http://viagrashop.com", "http://cheap-pills.example.com#top", "http://m.ads-track.example.com", "http://my-link-farm.example.org/x"]
    good = ["http://www.spamhaus.org/x", "http://spamassassin.apache.org", "http://tracker.debian.org/", "http://www.adult-swim.com", "http://alphabet.example.com", "http://adult-education.example.org/bets", "http://example.org/casino/", "http://downloads.example.org", None]
    rows = spark.createDataFrame(list(enumerate(bad + good)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(rows, url_filter.SPAM_GLOBS).collect()}
    assert [got[i] for i in range(len(got))] == ["block"] * len(bad) + ["allow"] * len(good)


def test_url_rules_and_parts(spark):
    urls = [None, "", "no scheme/x", "http://A.Example.NET/en/x?y", "https://net/", "http://x.net", "http://x.net?q=/en/", "http://mynet/", "a://b.org/fr/#x", "a://org/fr", "x://spam-farm.example.org/a://b.net/", "http://É.net/é"]
    rules = [url_filter.site_rule("net/", "block"), url_filter.site_rule("example.net/en/", "allow"), url_filter.site_rule("org/fr/", "allow"), *url_filter.SPAM_GLOBS]
    got = sorted(url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect())
    assert [(r.host, r.path) for r in got] == [plain.url_parts(u) for u in urls]
    assert [r.rule for r in got] == [None, None, None, "example.net/en/", "net/", None, None, None, "org/fr/", None, None, "net/"]
    assert [r.verdict for r in got] == ["allow"] * 4 + ["block"] + ["allow"] * 5 + ["block"] * 2


def test_archive_round_trip_is_deterministic(spark, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 3000)
    rows = [(i, f"http://x/{i}", "same text\r\n\r\nWARC/1.1" if i % 4 == 0 else f"é {i} " * 40) for i in range(60)] + [(70, None, None), (71, "a\r\nb", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folders = [fresh_subdir(spark, "archive-test") for _ in range(2)]
    manifests = [warc.write_archive(p, f, max_file_bytes=900) for p, f in zip((pages, pages.repartition(7)), folders, strict=True)]
    assert sorted(manifests[0].collect()) == sorted(manifests[1].collect())
    assert manifests[0].count() > 5
    got = {int(r.record_id): r for r in warc.read_archive(spark, folders[0], manifests[0]).collect()}
    assert len(got) == len(rows)
    for i, _, text in rows:
        payload = (text or "").encode()
        last = max(j for j, _, t in rows if (t or "") == (text or ""))
        assert got[i].payload_bytes == len(payload) and got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == last else ("revisit", str(last)))
        assert i != last or got[i].payload == payload


def test_empty_archive(spark):
    folder = fresh_subdir(spark, "archive-test")
    manifest = warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archive(spark, folder, manifest).count() == 0


def test_tokens_match_the_tokenizers_library(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    rng = random.Random(1)
    texts = [None, "", " ", "  a", "a ", "a \n b", "a\n \nb", "<|endoftext|>x <|endoftext|>", "日本語 عربي 🎉", "-" * 5000, "x" * 3000, "\x00\x1c \x85 \xa0y"]
    texts += ["".join(rng.choice("abetnosih  \n'.,-=01é") for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    spec = bpe.read_tokenizer(spark, path)
    ids = bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spec)
    got = sorted(bpe.decode(ids, spec).collect())
    want = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [bytes(r.ids) for r in got] == [b"".join(i.to_bytes(4, "little") for i in e.ids) for e in want]
    assert [r.text for r in got] == [t or "" for t in texts]
