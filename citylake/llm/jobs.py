"""The text operators applied to whole tables.

Each job takes (spark, data_dir), reads its table from that folder and returns
its full result. Jobs that need a vocabulary take it from the folder named by
the environment variable TOKENIZER_DIR unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm.bpe import encode_documents, read_definition
from citylake.llm.chat_format import format_chats
from citylake.llm.decontaminate import find_benchmark_passages
from citylake.llm.html_extract import extract_main_text
from citylake.llm.language_id import identify_language, train_language_model
from citylake.llm.pii import KINDS, find_personal_data, span_list, train_pii_model
from citylake.llm.prefix_trie import NODE, list_digests, prefix_trie
from citylake.llm.quality import score_quality, train_quality_model
from citylake.llm.sentence_pieces import encode_pieces, read_model
from citylake.llm.sharding import assign_shards
from citylake.llm.simhash import near_duplicates
from citylake.llm.tables import table
from citylake.llm.token_files import summarize_token_files, write_token_files
from citylake.llm.tokenizer_alignment import align_documents, link_support
from citylake.session import new_run_root


def vocabulary(spark: SparkSession, path: str | None = None) -> str:
    """The byte-level vocabulary's definition."""
    return read_definition(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def pieces(path: str | None = None) -> bytes:
    """The piece model's file."""
    return read_model(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with its roles repaired, as one marked text."""
    return format_chats(table(spark, data_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"), radius=3, shingle=3)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A fifth of the documents, told by
    the CRC-32 of their id, is never learned from (``held_out``)."""
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_language_model(documents, ~held_out)
    found = identify_language(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    documents = table(spark, data_dir, "documents")
    return score_quality(documents, train_quality_model(documents, table(spark, data_dir, "labels")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts and a digest of the exact
    formats, and all spans that redaction would replace."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(documents, train_pii_model(documents))

    def count(kind: str):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    digest = F.sha2(span_list("base_spans").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), digest, span_list("pii_spans").alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a slot in it for every document, row counts being balanced."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(rows, n_shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and edits."""
    return find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the
    text decoded from them."""
    found = encode_documents(table(spark, data_dir, "documents"), vocabulary(spark))
    n = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return found.select("doc_id", n, F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files, read the files back and
    return where each document lies and the checksum of its ids."""
    path = new_run_root(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), vocabulary(spark), path)
    return summarize_token_files(spark, path)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the byte-level and of the piece vocabulary lie over each
    other in every document, and how common their links are in all documents."""
    found = align_documents(table(spark, data_dir, "documents"), vocabulary(spark), pieces())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return link_support(found.withColumn("groups_sha256", digest).drop("groups"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations: how many share it, what
    follows it, the text bytes that sharing saves, and which of them end there."""
    trie = prefix_trie(turns, conversations)
    ended = F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    columns = ["conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"), ended]
    return trie.nodes.join(list_digests(trie.ends, NODE, "conv_id"), NODE, "left").select(*columns)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, its end id included, and
    a digest of the text decoded from them."""
    found = encode_pieces(table(spark, data_dir, "documents"), pieces())
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
