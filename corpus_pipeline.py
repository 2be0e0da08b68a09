"""Corpus pipeline: from raw documents to tokenised training text.

Stages run in order.  Each is written as Parquet and read back as the next one's documents, so
a lost executor or a restart never repeats more than one stage:

1. language identification sets ``lang`` and removes documents without a language;
2. line deduplication removes the boilerplate lines of each source;
3. near-duplicate removal keeps the document with the smallest id of every group;
4. benchmark decontamination removes documents that hold benchmark passages;
5. tokenisation adds the token ids.

All stages but the last return the columns of ``documents``.  Stages 3 and 4 decide on each row by a
key of its own, so rows with equal ids, or without one, are judged by their text like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.llm import bpe, decontaminate, jobs, language_id, line_dedup, simhash
from sigmawatch.llm.staging import staged

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; documents with no language go.

    If no labelled document teaches a language, all documents with letters stay, with ``lang`` null.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.lit(None).cast("string")).select(*COLUMNS)
    found = language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that stand on many documents of the same source."""
    cleaned = line_dedup.drop_boilerplate(docs, "source")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row_key``, written with them so that it stays the same in every read."""
    return staged(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row_key")), "keyed-documents")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows = _keyed(docs)
    # Ordered by id, rows without one last, so the smallest id of a group stays.
    ordered = rows.select("text", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key").alias("place"))
    groups = simhash.near_duplicates(ordered, jobs.SHINGLE_WORDS, jobs.MAX_DISTANCE, doc_id="place")
    copies = groups.where("doc_id.row_key <> component_id.row_key").select("doc_id.row_key")
    return rows.join(copies, "row_key", "left_anti").select(*COLUMNS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a passage of a benchmark item."""
    rows = _keyed(docs)
    found = decontaminate.contamination(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), jobs.WINDOW_WORDS, doc_id="row_key")
    return rows.join(found.where("n_hit > 0").select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(*COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    tokens = bpe.encode(docs, jobs.tokenizer(spark))
    return tokens.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", remove_boilerplate),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
