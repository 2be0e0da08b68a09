"""URL filters: all wildcard rules at once on a bit-parallel automaton.

Each rule is a glob over the canonical URL, ``.host/path``.  ``*`` stands for any characters
but a slash, ``**`` for any characters.  For unnamed rules an empty path is ``/``, the host ends in
a dot and its hyphens are dots, so one glob finds a word anywhere in a host.  All rules' characters are packed into one row
of 64-bit words, one bit per place in a rule.  Reading a character moves every rule
on at once: shift all bits by one, keep those whose rule has that character there, and keep
the places that wait at a wildcard.  A rule fits if its last bit is set at the end.

The URLs of a batch advance side by side, the longest first, so the work for each
character is a few operations on whole arrays.

Defined results: a null URL and one without ``://`` have an empty host and path, fit no rule and get the
default verdict.  Of several rules that fit, the longest decides, then the first listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    glob: str
    verdict: str  # allow or block
    name: str | None = None


def site_rule(name: str, verdict: str) -> Rule:
    """A rule such as ``example.net/en/``: the host with all its subdomains, and how the path begins."""
    return Rule(f"*.{name}**", verdict, name)


#: Words that hosts of each kind are named for.
SPAM_WORDS = {
    "betting": ("bet", "bets", "betting", "bookmaker", "casino", "gambling", "jackpot", "poker", "roulette", "slots", "sportsbook"),
    "adult": ("adult", "camgirls", "escort", "escorts", "hentai", "milf", "nudes", "porn", "porno", "sexcam", "xxx"),
    "drugs": ("cialis", "levitra", "pills", "steroids", "tramadol", "viagra", "xanax"),
    "adverts": ("ads", "adserver", "adservice", "advert", "adverts", "banners", "clickbank", "doubleclick", "popads", "popunder", "tracker"),
    "link farms": ("backlink", "backlinks", "linkfarm", "link.farm", "seo.links", "spam"),
}
#: Longer names that hold such a word and mean something else.
HARMLESS = ("adult.care", "adult.education", "adult.learning", "adult.literacy", "adult.school")
#: Words that also start longer names of the kind.
SPAM_STEMS = ("casino", "porn", "spam", "viagra")
#: Sites that the words above misjudge, with their subdomains.
KNOWN_SITES = {"adult-swim.com": "allow", "adultswim.com": "allow", "spamassassin.apache.org": "allow", "spamcop.net": "allow", "spamhaus.org": "allow",
               "tracker.debian.org": "allow", "bet365.com": "block", "betfair.com": "block", "williamhill.com": "block", "xvideos.com": "block"}
SPAM_GLOBS = (
    *[Rule(f"*.{stem}*/**", "block") for stem in SPAM_STEMS], *[Rule(f"*.{w}.*/**", "block") for words in SPAM_WORDS.values() for w in words],
    *[Rule(f"*.{w}.*/**", "allow") for w in HARMLESS], *[Rule(f"*.{site.replace('-', '.')}./**", verdict) for site, verdict in KNOWN_SITES.items()],
)


class GlobAutomaton:
    """Shift-And masks of a list of globs."""

    def __init__(self, globs: Sequence[str]):
        # One bit for the start of each rule (no character leads there), then one for each of its characters.
        steps: list[int | None] = []
        slash_free, free, last = [], [], []
        for glob in globs:
            steps.append(None)
            for token in re.findall(rb"(?s)\*\*|.", glob.encode()):
                if token == b"**":
                    free.append(len(steps) - 1)
                elif token == b"*":
                    slash_free.append(len(steps) - 1)
                else:
                    steps.append(token[0])
            last.append(len(steps) - 1)
        self.words = -(-len(steps) // 64)
        self.begin = self._mask([i for i, c in enumerate(steps) if c is None])
        self.moves = np.stack([self._mask([i for i, c in enumerate(steps) if c == byte]) for byte in range(256)])
        self.waits = np.stack([self._mask(free + (slash_free if byte != ord("/") else [])) for byte in range(256)])
        self.last = np.array(last, np.int64)

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for b in bits:
            mask[b // 64] |= np.uint64(1 << b % 64)
        return mask

    def match(self, texts: list[bytes]) -> np.ndarray:
        """One row per text and one column per glob: whether it fits the whole text."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        data, ordered = np.frombuffer(b"".join(texts), np.uint8), -sizes[order]
        state = np.tile(self.begin, (len(texts), 1))
        one, top = np.uint64(1), np.uint64(63)
        for i in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(ordered, -i, "left"))
            byte, now = data[starts[:live] + i], state[:live]
            shifted = now << one
            shifted[:, 1:] |= now[:, :-1] >> top
            state[:live] = (shifted & self.moves[byte]) | (now & self.waits[byte])
        ends = state[:, self.last // 64] >> (self.last % 64).astype(np.uint64) & one
        out = np.empty(ends.shape, bool)
        out[order] = ends.astype(bool)
        return out


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, rules: Sequence[Rule], page_id: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """Per page its id, ``host``, ``path``, the ``rule`` that decided (null for unnamed rules and none) and ``verdict``.

    Named rules go before unnamed ones.
    """
    ranked = sorted(rules, key=lambda r: (r.name is None, -len(r.name or r.glob)))
    named, unnamed = (GlobAutomaton([r.glob for r in ranked if (r.name is None) == general]) for general in (False, True))
    names, verdicts = [*[r.name for r in ranked], None], [*[r.verdict for r in ranked], default]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            fits = np.hstack([named.match([f".{h}{p}".encode("utf-8", "replace") for h, p in zip(hosts, paths, strict=True)]),
                              unnamed.match([f".{h.replace('-', '.')}.{p or '/'}".encode("utf-8", "replace") for h, p in zip(hosts, paths, strict=True)])])
            first = np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked)) if ranked else np.zeros(len(hosts), int)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([names[i] for i in first], pa.string()),
                                              pa.array([verdicts[i] for i in first], pa.string())],
                                             names=["page_id", "host", "path", "rule", "verdict"])

    rows = pages.select(F.col(page_id).alias("page_id"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    return rows.mapInArrow(run, f"page_id {rows.schema[0].dataType.simpleString()}, host string, path string, rule string, verdict string")
