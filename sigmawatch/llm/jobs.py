"""Named jobs over a folder of corpus tables, each ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet``, ``pages.parquet``, ``benchmark.parquet`` and
``conversations.parquet``.  Each job applies one operator to its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.llm import (bpe, chat_format, decontaminate, html_extract, language_id, line_dedup, quality, simhash,
                            token_counts, url_filter, warc, whitening)
from sigmawatch.llm.staging import staged
from sigmawatch.session import fresh_subdir

SHINGLE_WORDS, MAX_DISTANCE = 4, 4
WINDOW_WORDS = 10
#: Documents of more tokens do not fit one training window.
TOKEN_LIMIT = 512
WHITENED = 32
TOKENIZER = "byte_bpe_50k.json"
#: Sites and site sections with a fixed verdict; the glob rules judge all others.
SITE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    """A language model learnt from the labelled documents that are not held out."""
    return language_id.train(docs.where(~language_id.held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with a quarter held out from training to measure accuracy."""
    docs = _table(spark, data_dir, "documents")
    found = language_id.identify(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_extract.extract(_table(spark, data_dir, "pages"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe what a reader of the formatted text gets back."""
    turns = conversations.withColumn("parts", chat_format.text_part(F.col("text")))
    chats = chat_format.format_chats(turns)
    read = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                        chat_format.read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(chat_format.read_learnt(F.col("formatted"), F.col("loss_mask")), "").alias("learnt"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    return quality.judge(_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = [*(url_filter.site_rule(*r) for r in SITE_RULES), *url_filter.SPAM_GLOBS]
    return url_filter.filter_urls(_table(spark, data_dir, "pages"), rules)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand on many pages of its source."""
    docs = line_dedup.drop_boilerplate(_table(spark, data_dir, "documents"), "source")
    return docs.select("doc_id", "source", "text", "lines_dropped")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and which items these are."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), WINDOW_WORDS)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it is in."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DISTANCE)


def tokenizer(spark: SparkSession) -> str:
    """The tokenizer file from the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_tokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    spec = tokenizer(spark)
    decoded = bpe.decode(bpe.encode(_table(spark, data_dir, "documents"), spec), spec)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it needs more than one training window."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer(spark))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files below the shared folder and list the records read back from them."""
    folder = fresh_subdir(spark, "archive")
    manifest = warc.write_archive(_table(spark, data_dir, "pages"), folder)
    return warc.read_archive(spark, folder, manifest, with_payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def whitened_components(vectors: DataFrame) -> DataFrame:
    """Every whole-number vector's whitened components, one row each, with what the whitening rests on.

    ``deviation`` is the squared distance from the centre times the squared number of vectors, exact;
    it is null where a BIGINT cannot hold it.
    """
    rows = staged(whitening.usable(vectors.select("vec_id", "embedding")), "vectors")
    model = whitening.fit(rows, WHITENED)
    places = sorted(rows.select(F.posexplode("embedding")).groupBy("pos").agg(F.sum("col"), F.count("*")).collect())
    sums, n = [p[1] for p in places], places[0][2] if places else 0
    from_centre = F.zip_with("embedding", F.lit(sums).cast("array<bigint>"), lambda x, total: F.lit(n).cast("long") * x - total)
    squares = F.aggregate(from_centre, F.lit(0).cast("long"), lambda found, x: F.try_add(found, F.try_multiply(x, x)))
    whitened = whitening.whiten(rows.select("vec_id", squares.alias("deviation"), "embedding"), model)
    share = F.lit([float(v / model.total) for v in model.variances]).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
