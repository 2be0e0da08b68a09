"""Removal of site boilerplate: lines that stand on a large share of a site's pages.

For every site, the pages holding a line are divided by the site's pages; lines above
the ratio are boilerplate there, whatever they are elsewhere, and go from every page of the site.  Lines
are compared without white space around them.

Copies must not turn their own text into boilerplate.  So equal texts count as one page, and so do
all near copies of a site together: pages with at least ``copy_share`` of their characters in lines that
other pages of the site have too.

Defined results: blank lines are never boilerplate, nor are lines on a single page.  A null text stays
null and is no page.  Null sites form a site of their own.  Other columns stay as they are; one
named ``lines_dropped`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmawatch.llm.staging import staged

LINE_ENDS = " \t\r\f\x0b "
#: A line on very many pages is dealt to this many tasks.
PARTS = 32


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(LINE_ENDS))


def boilerplate_lines(pages: DataFrame, site: str, text: str, ratio: float, copy_share: float) -> DataFrame:
    """``site`` (its hash) and ``lines``, the hashes of the lines on more than ``ratio`` of its pages."""
    texts = pages.where(F.col(text).isNotNull()).select(F.xxhash64(site).alias("site"), F.xxhash64(text).alias("page"), F.col(text).alias("text"))
    line = lambda x: F.struct(F.xxhash64(_trimmed(x)).alias("line"), F.length(_trimmed(x)).alias("chars"))
    found = (texts.select("site", "page", F.explode(F.array_distinct(F.transform(_lines(F.col("text")), line))).alias("l"))
             .select("site", "page", "l.*").where("chars > 0").groupBy("site", "page", "line").agg(F.max("chars").alias("chars")))
    found = staged(found.withColumn("part", F.pmod("page", F.lit(PARTS)).cast("int")), "page-lines")

    repeated = found.groupBy("site", "line").agg(F.count("*").alias("on")).where("on > 1").select("site", "line", F.lit(True).alias("repeated"))
    dealt = repeated.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    shared = F.when(F.col("repeated"), F.col("chars")).otherwise(0)
    judged = found.join(dealt, ["site", "line", "part"], "left").groupBy("site", "page").agg(
        (F.sum(shared) >= copy_share * F.sum("chars")).alias("copy"), F.collect_list(F.when(F.col("repeated"), F.col("line"))).alias("lines"))
    judged = staged(judged, "judged-pages")

    counted = F.count_if(~F.col("copy")) + F.max(F.col("copy").cast("int"))
    totals = judged.groupBy("site").agg(counted.alias("pages"))
    lines = judged.select("site", "copy", F.explode("lines").alias("line")).groupBy("site", "line").agg(counted.alias("on_pages"))
    return (lines.join(totals, "site").where((F.col("on_pages") > 1) & (F.col("on_pages") > ratio * F.col("pages")))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, site: str, text: str = "text", ratio: float = 0.01, copy_share: float = 0.8) -> DataFrame:
    """``pages`` with ``text`` cleaned and the count ``lines_dropped`` added; all rows and other columns stay."""
    common = staged(boilerplate_lines(pages, site, text, ratio, copy_share), "boilerplate")
    joined = pages.select(F.struct("*").alias("row"), F.xxhash64(site).alias("site")).join(common, "site", "left")
    lines = _lines(F.col("row")[text])
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("lines"), F.xxhash64(_trimmed(line))))
    cleaned = joined.select("row", F.when(F.col("lines").isNotNull(), kept).alias("kept"))
    dropped = F.coalesce(F.size(lines) - F.size("kept"), F.lit(0))
    changed = F.when(dropped > 0, F.array_join("kept", "\n")).otherwise(F.col("row")[text])
    whole = F.col("row").withField("lines_dropped", F.when(F.col("kept").isNotNull(), dropped).otherwise(0)).withField(text, changed)
    return cleaned.select(whole.alias("row")).select("row.*")
