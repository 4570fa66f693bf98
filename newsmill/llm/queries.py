"""The operators of this package over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from secrets import token_bytes

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsmill.llm.contamination import benchmark_matches
from newsmill.llm.language import identify_language, learn_languages
from newsmill.llm.lines import drop_repeated_lines
from newsmill.llm.minhash import near_duplicate_sets
from newsmill.llm.mixing import mix_sources, word_count
from newsmill.llm.personal import pseudonymise_documents
from newsmill.llm.quality import learn_quality, score_quality
from newsmill.llm.search import build_index, search
from newsmill.llm.simhash import near_duplicates
from newsmill.llm.tables import landed, read
from newsmill.llm.tokens import count_tokens
from newsmill.llm.urls import bad_page, judge_urls


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash (hexadecimal) and the smallest identifier of its group of near copies."""
    groups = near_duplicates(read(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of distinct shingles of four words, the smallest identifier of its group of
    texts that share at least 80 % of them, and whether it is the one of its group that stays."""
    groups = near_duplicate_sets(read(spark, folder, "documents"), shingle_words=4, percent=80)
    return groups.select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, how many repeat elsewhere and go, and a digest of what stays."""
    kept = drop_repeated_lines(read(spark, folder, "documents"), min_chars=10)
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row by the CRC-32 of its identifier as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; labels of fold 1 of 3 are held out from learning."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = learn_quality(docs, labels.where(fold("doc_id", 3) != 1))
    scored = score_quality(docs, model)
    return scored.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 2,048 tokens."""
    return count_tokens(read(spark, folder, "documents"), limit=2048).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; labelled documents of fold 0 of 5 are held out from learning."""
    docs = read(spark, folder, "documents")
    model = learn_languages(docs.where(fold("doc_id", 5) != 0), "text", "lang")
    found = identify_language(docs, model)
    return found.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's part in a mix whose sources, in order of their names, weigh 1, 2, 3, 1, 2, 3 ..., and the
    output shards that take it."""
    docs = landed(read(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size")), "sizes")
    mixed = mix_sources(docs, cyclic_weights(docs), "size")
    taken = F.col("size") * F.size("shards")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "shards")


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources of ``docs`` by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().withColumn("weight", (place - 1) % 3 + 1)


URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


# Public suffixes of two labels under which many sites are registered; the last label is one anyway.
URL_SUFFIXES = ["ac.uk", "co.in", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "org.uk"]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the URL rule that fits it, and whether to keep it. Nobody has labelled these
    pages, so the outcomes that teach a host's reputation are judged from their own visible text."""
    pages = read(spark, folder, "pages")
    suffixes = spark.range(1).select(F.explode(F.array(*map(F.lit, URL_SUFFIXES))).alias("suffix"))
    judged = judge_urls(pages, URL_RULES, pages.select("url", bad_page("html").alias("bad")), suffixes)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and the similarity of the passage."""
    docs, items = read(spark, folder, "documents"), read(spark, folder, "benchmark")
    found = docs.select("doc_id", F.explode(benchmark_matches("text", items)).alias("match"))
    return found.select("doc_id", F.col("match.item").alias("item_id"), "match.similarity", "match.start")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data. Set ``spark.newsmill.pseudonyms.secret`` to get the
    same pseudonyms in every run. Without it the key is random and kept nowhere, so nobody can undo the mapping."""
    secret = spark.conf.get("spark.newsmill.pseudonyms.secret", None)
    key = secret.encode() if secret else token_bytes(32)
    return pseudonymise_documents(read(spark, folder, "documents").select("doc_id", "text"), key)


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document whose identifier is divisible by 100, the ten documents that answer its whole text
    best, itself included."""
    docs = read(spark, folder, "documents")
    return search(build_index(docs), docs.where(F.col("doc_id") % 100 == 0), k=10)
