import random

from sigmawatch.llm import line_dedup

SCHEMA = "doc_id long, text string, source string, lines string, row string, lines_dropped string"


def cleaned(spark, pages, **kwargs):
    """The cleaned texts of (id, text, site) pages in a table whose other columns have awkward names."""
    rows = line_dedup.drop_boilerplate(spark.createDataFrame([(*p, "a", "b", "c") for p in pages], SCHEMA), "source", **kwargs)
    assert rows.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return {r.doc_id: (r.text, r.lines_dropped) for r in rows.collect()}


def plain(pages, ratio=0.01, copy_share=0.8):
    """The same by comparing texts one by one."""
    sites, out = {}, {}
    trimmed = lambda text: {x.strip(line_dedup.LINE_ENDS) for x in text.split("\n")} - {""}
    for _, text, site in pages:
        if text is not None:
            sites.setdefault(site, {})[text] = trimmed(text)
    common = {}
    for site, texts in sites.items():
        on = lambda line, texts=texts: [t for t, lines in texts.items() if line in lines]
        copy = {t for t, lines in texts.items() if lines and sum(len(x) for x in lines if len(on(x)) > 1) >= copy_share * sum(map(len, lines))}
        count = lambda found, copy=copy: len(set(found) - copy) + bool(set(found) & copy)
        total = count([t for t, lines in texts.items() if lines])
        common[site] = {x for lines in texts.values() for x in lines if count(on(x)) > max(1, ratio * total)}
    for i, text, site in pages:
        if text is None:
            out[i] = (None, 0)
            continue
        lines = text.split("\n")
        kept = [x for x in lines if x.strip(line_dedup.LINE_ENDS) not in common[site]]
        out[i] = ("\n".join(kept), len(lines) - len(kept))
    return out


def test_small_sites_and_stubs_are_cleaned_and_copies_stay(spark):
    # Made-up sites: five articles and a stub below one menu, and an article that was copied with small changes.
    menu = "Home page\nAll our stories\nContact and imprint"
    pages = [(i, f"{menu}\nA story of its own, number {i}, told at some length to its readers.\nAnd its {i}th end, as told.", "small") for i in range(5)]
    pages.append((5, f"{menu}\nSoon.", "small"))
    article = [f"Sentence {k} of an article that many pages copied." for k in range(20)]
    pages += [(10 + i, "\n".join([*article[:i], f"Edited by hand {i}.", *article[i + 1:]]), "copies") for i in range(8)]
    got = cleaned(spark, pages)
    assert got == plain(pages)
    assert got[5] == ("Soon.", 3) and all(got[i][1] == 3 for i in range(5))
    assert all(got[10 + i] == (pages[6 + i][1], 0) for i in range(8))


def test_any_pages_equal_the_plain_version(spark):
    rnd = random.Random(4)
    lines = ["", "  ", *(f"line {i} " * rnd.randint(1, 4) for i in range(60))]
    pages = [(i, "\n".join(rnd.choices(lines, k=rnd.randint(1, 6)) + [f"own {i}"] * rnd.randint(0, 2)), rnd.choice(["a", "b", None])) for i in range(150)]
    pages += [(900, None, "a"), (901, "", None), (902, pages[3][1], pages[3][2])]
    for ratio in (0.01, 0.15):
        assert cleaned(spark, pages, ratio=ratio) == plain(pages, ratio)
