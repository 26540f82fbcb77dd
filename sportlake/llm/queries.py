"""The corpus operators with production parameters over the landed tables.

Each function takes a session and the folder of the landed tables, applies one
operator to a whole table and returns one row per input row (or piece).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.llm.byte_tokens import encode_and_decode
from sportlake.llm.html import extract_text
from sportlake.llm.language_model import score_texts
from sportlake.llm.mixing import mix_documents
from sportlake.llm.near_duplicates import near_duplicates
from sportlake.llm.packing import pack_documents
from sportlake.llm.quality import judge_quality
from sportlake.llm.substrings import repeated_passages
from sportlake.llm.toxicity import score_toxicity, train_toxicity
from sportlake.llm.urls import Rule, judge_urls
from sportlake.llm.vectors import near_duplicate_vectors


def _table(spark: SparkSession, landing: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{landing}/{name}.parquet")


def packed_sequences(spark: SparkSession, landing: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(_table(spark, landing, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, landing: str) -> DataFrame:
    """Components of documents whose sets of word pairs overlap by 80 percent or more."""
    found = near_duplicates(_table(spark, landing, "documents"), width=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, landing: str) -> DataFrame:
    """Counts over every text, and whether the document passes the quality rules."""
    judged = judge_quality(_table(spark, landing, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def toxicity_scores(spark: SparkSession, landing: str) -> DataFrame:
    """Toxicity of every document; every fifth document by checksum is held out of training."""
    documents = _table(spark, landing, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, landing, "labels").where(~held_out).select("doc_id", "toxic").distinct()
    model = train_toxicity(documents, labels)
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


#: Sites with a fixed verdict.
SITE_RULES = (Rule("com/", "allow"), Rule("example.com/en/", "block"), Rule("www.example.com/en/", "allow"),
              Rule("net/es/", "block"), Rule("net/fr/", "block"))


def url_verdicts(spark: SparkSession, landing: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the words of its host and path."""
    return judge_urls(_table(spark, landing, "pages"), SITE_RULES)


def page_texts(spark: SparkSession, landing: str) -> DataFrame:
    """Main text of every page; pages whose url ends in the number of a document that they show are the labelled ones."""
    pages = _table(spark, landing, "pages")
    number = F.regexp_extract("url", r"/(\d+)(?:[/.?#]|$)", 1)
    # Some hundred pages are enough to learn the tags' scores from.
    shown = (pages.where(number != "").orderBy(F.xxhash64("url"), "url").limit(300)
             .select("html", number.cast("long").alias("doc_id")))
    known = _table(spark, landing, "documents").select("doc_id", "text").join(F.broadcast(shown), "doc_id")
    # The number may mean something else: the text's start must be on the page.
    labelled = known.where(F.contains("html", F.substring("text", 1, 40))).select("html", "text")
    return extract_text(pages, labelled).withColumn("n_chars", F.char_length("text").cast("long"))


#: Shares of the languages; sources are evened out to the square root of their size, topics to equal shares.
MIXTURE = {"source": 0.5, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, "topic": 0.0}


def with_topic(documents: DataFrame) -> DataFrame:
    """Documents with a stand-in for a topic label: one of eight groups, by the text's first long word."""
    word = F.lower(F.regexp_extract(F.coalesce("text", F.lit("")), r"([^\x20\x09-\x0D]{9,})", 1))
    return documents.withColumn("topic", F.pmod(F.xxhash64(word), F.lit(8)).cast("string"))


def mixture_sample(spark: SparkSession, landing: str) -> DataFrame:
    """Every document's probability in the target mixture, and whether it is drawn."""
    mixed = mix_documents(with_topic(_table(spark, landing, "documents")), MIXTURE)
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def near_duplicate_embeddings(spark: SparkSession, landing: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9 or more."""
    return near_duplicate_vectors(_table(spark, landing, "embeddings"), least=0.9)


def repeated_document_passages(spark: SparkSession, landing: str) -> DataFrame:
    """Passages that a document shares with an earlier one."""
    return repeated_passages(_table(spark, landing, "documents"))


def language_model_scores(spark: SparkSession, landing: str) -> DataFrame:
    """Log probability of every document; every seventh by checksum is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(_table(spark, landing, "documents"), held_out)


def byte_token_round_trip(spark: SparkSession, landing: str) -> DataFrame:
    """Checksums of every document's token ids and of the bytes that they decode to."""
    decoded = encode_and_decode(_table(spark, landing, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
