"""The corpus operators over the tables ``documents``, ``pages``, ``labels`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.chat_views import perspectives
from pitchside.llm.exact_dedup import exact_copies
from pitchside.llm.language_id import learn_trees, predict_languages
from pitchside.llm.line_dedup import repeated_lines
from pitchside.llm.mixing import copies_per_document, document_sizes
from pitchside.llm.personal_data import CERTAIN, listed, personal_data
from pitchside.llm.pieces import encoded_documents, load_transducer
from pitchside.llm.quality_rules import judge_quality, log_ratios
from pitchside.llm.sharding import sharded_documents
from pitchside.llm.shingle_join import similar_documents
from pitchside.llm.url_rules import judge_urls
from pitchside.sources.tables import table

#: Hosts and starts of paths that are allowed or blocked, subdomains included.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def corpus_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the numbers of its lines that repeat an earlier line of the corpus."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = repeated_lines(docs).select("doc_id", "repeated")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated"), "repeated")


def labelled_for_training(docs: DataFrame) -> DataFrame:
    """Documents to learn languages from: three of four, by a checksum of the id."""
    return docs.where(~held_out()).select("doc_id", "lang", "text")


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    trees = learn_trees(labelled_for_training(docs))
    return predict_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), trees).drop("text")


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as a training example from the view of each participant."""
    return perspectives(table(spark, tables_dir, "conversations"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by at least 90% of their three-word shingles."""
    return similar_documents(table(spark, tables_dir, "documents"), n=3, similarity=(9, 10))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy with the same text that stays."""
    return exact_copies(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes from every document."""
    mix = copies_per_document(document_sizes(table(spark, tables_dir, "documents")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether decoding them gives the text back."""
    return encoded_documents(table(spark, tables_dir, "documents"), load_transducer())


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    shards = sharded_documents(table(spark, tables_dir, "documents"), 24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document; documents labelled as good are the trusted text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    trusted = table(spark, tables_dir, "labels").where("quality = 1")
    return judge_quality(docs, log_ratios(docs, trusted))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, and how much of the kinds that are certain."""
    spans = personal_data(table(spark, tables_dir, "documents"))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in CERTAIN]
    certain = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))
    return spans.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
