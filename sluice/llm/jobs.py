"""Corpus jobs over a folder of tables: each applies one operator to its whole table.

All are functions of ``(spark, tables_dir)``. Digests stand in for token
sequences and texts where a result would otherwise repeat its whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.chunk_dedup import drop_repeated_passages
from sluice.llm.host_reputation import judge_pages
from sluice.llm.jaccard_join import jaccard_groups
from sluice.llm.line_rules import clean_lines
from sluice.llm.nbest_pieces import decode_pieces, encode_nbest
from sluice.llm.packing import pack_binary
from sluice.llm.site_lines import drop_site_boilerplate
from sluice.llm.toxicity import score_toxicity, train_toxicity
from sluice.llm.vector_links import link_vectors
from sluice.llm.word_languages import tag_languages, train_languages
from sluice.plans.tables import table


# Addresses that are decided by rule: everything at or below the host whose path starts so.
ADDRESS_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as sequences of a power of two of tokens; one row per sequence with a checksum of its tokens."""
    pieces = pack_binary(table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled documents that aren't held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-first quality verdict on every document, with the counts behind it."""
    return clean_lines(table(spark, tables_dir, "documents")).drop("clean_text")


def strip_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats on many pages."""
    return drop_site_boilerplate(table(spark, tables_dir, "documents").select("doc_id", "source", "text"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard_groups(table(spark, tables_dir, "documents"))


def strip_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that a document with a smaller id holds too."""
    return drop_repeated_passages(table(spark, tables_dir, "documents").select("doc_id", "text"))


def filter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page allowed or blocked by its address; a page is known to be bad if its label says low quality."""
    outcomes = table(spark, tables_dir, "labels").select(F.col("doc_id").alias("page_id"), (1 - F.col("quality")).alias("bad"))
    return judge_pages(table(spark, tables_dir, "pages"), outcomes, ADDRESS_RULES)


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.93 or more."""
    return link_vectors(table(spark, tables_dir, "embeddings"))


def segment_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best segmentations of every document, with checksums of the pieces and of the text they spell."""
    found = encode_nbest(table(spark, tables_dir, "documents"), n=3, also={"decoded": decode_pieces})
    return found.select(
        "doc_id", "rank", "score", "n_pieces", F.crc32("ids").alias("ids_crc32"),
        F.crc32(F.col("decoded").cast("binary")).alias("text_crc32"),
    )


def tag_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents with a known one; one in four is kept from training."""
    docs = table(spark, tables_dir, "documents")
    kept = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    tagged = tag_languages(docs.select("doc_id", "text"), train_languages(docs.where(~kept)))
    return tagged.select("doc_id", kept.alias("held_out"), "language.lang_pred", "language.score")
