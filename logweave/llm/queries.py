"""The text operators applied to the tables of a data folder.

Every function takes a session and the folder, reads a whole table and returns one row
per document, page or piece. Texts are summed up by counts and checksums; the operators
themselves return the texts, ids and spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.exact_dups import exact_duplicates
from logweave.llm.html_text import extract_text
from logweave.llm.language_id import fit_language_model, identify_languages
from logweave.llm.licenses import find_licenses
from logweave.llm.near_dups import near_duplicates
from logweave.llm.packing import pack_documents
from logweave.llm.piece_codec import decode_texts, encode_texts, model_path
from logweave.llm.quality import quality_verdicts
from logweave.llm.repeats import remove_repeats
from logweave.llm.sharding import place_documents
from logweave.llm.token_store import read_tokens, write_tokens
from logweave.llm.tokens import tokenizer_path
from logweave.llm.whitening import whiten
from logweave.session import table_path, work_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the adaptive quality rules keep it."""
    return quality_verdicts(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them."""
    docs = _documents(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from a token store."""
    path = work_dir(spark, "token-store")
    write_tokens(_documents(spark, data_dir), path, tokenizer_path(), end_id=0)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to the same text."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, data_dir).select("doc_id", "text", F.sha2(text, 256).alias("text_sha256"))
    ids = encode_texts(docs, model_path()).withColumns({
        "n_pieces": (F.octet_length("piece_ids") / 4).cast("long"), "ids_crc32": F.crc32("piece_ids")})
    return (decode_texts(ids, model_path())
            .withColumn("same_text", F.sha2("text", 256) == F.col("text_sha256")).drop("text"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(_documents(spark, data_dir))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because they stand in a passage found elsewhere."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text; the one with the largest id stays."""
    return exact_duplicates(_documents(spark, data_dir), keep="largest")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    return pack_documents(_documents(spark, data_dir), tokenizer_path(), size=1024, end_id=2)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names."""
    return find_licenses(_documents(spark, data_dir).select("doc_id", "text")).drop("detections")


def vector_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four directions in which the distinct embeddings differ most."""
    return whiten(spark.read.parquet(table_path(data_dir, "embeddings")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of near equal size, copies of a text in one shard.

    No shard count but this one is planned, so ``grown_shard`` is null.
    """
    placed = place_documents(_documents(spark, data_dir), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
