"""Plain versions of what the text operators compute, for small inputs."""

import re
from collections import Counter


def space_words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def counts(text):
    text = text or ""
    words = space_words(text)
    seen, copies = set(), 0
    for line in text.split("\n"):
        if space_words(line):
            copies += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(covered)


def benchmark_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def contamination(text, items, size=10):
    """Words, words inside benchmark windows, and the ids of the items found, from (id, text) items."""
    words = benchmark_words(text)
    places = {}
    hit, found = set(), set()
    for item, item_text in items:
        item_words = benchmark_words(item_text)
        n = min(size, len(item_words))
        if n not in places:
            places[n] = {}
            for i in range(len(words) - n + 1):
                places[n].setdefault(tuple(words[i:i + n]), []).append(i)
        for i in range(len(item_words) - n + 1) if n else ():
            for at in places[n].get(tuple(item_words[i:i + n]), ()):
                hit |= set(range(at, at + n))
                found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


def url_parts(url):
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.split(r"[/?#]", rest)[0]
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), re.split(r"[?#]", rest[len(host):])[0]
