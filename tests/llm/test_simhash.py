import random

import numpy as np
import pytest
import xxhash

from sigmawatch.llm.components import component_ids
from sigmawatch.llm.simhash import fingerprint, linked, near_duplicates


def plain_fingerprint(text, n):
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, distance):
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if bin(a ^ codes[j]).count("1") <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("text", ["", " \n", "one", "One two\tthree", "a b c d", "a b c d e A B c", "é É ß " * 30])
def test_fingerprint_matches_the_definition(text):
    assert fingerprint(text, 4) & (1 << 64) - 1 == plain_fingerprint(text, 4)


def test_links_in_gray_order_match_all_pairs():
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(25)]
    codes = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(12)})
    assert linked(np.array(codes, np.uint64), 4).tolist() == plain_groups(codes, 4)


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("sigmawatch.llm.simhash.PART_SIZE", 8)  # so that buckets are cut into parts
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    rows = [(900, None), (901, ""), (902, "  "), (903, "single"), (904, "Single")]
    for i in range(12):
        base = [rng.choice(words) for _ in range(300)]
        for j in range(10):
            text = list(base)
            text[rng.randrange(300)] = "changed" if j % 3 else text[0]
            rows.append((100 * i + j, " ".join(text)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 4).collect()
    rows.sort(key=lambda r: r[0])
    codes = [plain_fingerprint(t or "", 4) for _, t in rows]
    want = {(d, f"{c:016x}", rows[g][0]) for (d, _), c, g in zip(rows, codes, plain_groups(codes, 4), strict=True)}
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == want


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 4, 4).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5, 5), (1001, 1000)]
    got = {r.node: r.root for r in component_ids(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1100)}
