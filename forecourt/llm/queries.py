"""Queries that run each operator on a full table in a corpus folder, with output that is easy to compare and audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import flag_contaminated
from forecourt.llm.extraction import extract_main_text
from forecourt.llm.minhash import SimilarityConfig
from forecourt.llm.near_duplicates import find_near_duplicates
from forecourt.llm.packing import pack_pieces, tokenize_into_pieces
from forecourt.llm.quality import MIN_QUALITY, fit_quality
from forecourt.llm.repeats import remove_repeats
from forecourt.llm.scoring import score_documents
from forecourt.llm.search import MetricIndex, quantize
from forecourt.llm.tables import in_fold, read_table
from forecourt.llm.warc import extract_page_id, read_archives, write_archives
from forecourt.workspace import scratch_folder


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains ``benchmark`` items, and report which ones."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position and token ID CRC-32."""
    pieces = tokenize_into_pieces(read_table(spark, folder, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back. An invalid record fails the query."""
    archive_dir = scratch_folder(spark)
    write_archives(read_table(spark, folder, "pages"), archive_dir)
    headers = F.col("headers")
    content_length = F.col("http_headers")["content-length"].cast("bigint")
    record_type = F.when(F.isnull("error"), headers["warc-type"]).otherwise(
        F.raise_error(F.col("error"))
    )
    return read_archives(spark, archive_dir).select(
        extract_page_id(headers["warc-record-id"]).alias("page_id"),
        F.when(record_type == "revisit", content_length)
        .otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        record_type.alias("record_type"),
        extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity and flag the one to keep in each group."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(percent=85)
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with language models trained on six of seven folds."""
    return score_documents(
        read_table(spark, folder, "documents"), training=~in_fold("doc_id", 7, 2)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a quality classifier trained on four of five folds of ``labels``."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 5, 0)
    scores = fit_quality(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics after removing all repeated 200-byte substrings, including first occurrences."""
    return remove_repeats(
        read_table(spark, folder, "documents"), keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th vector, excluding self-matches."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return MetricIndex.build(vectors).top_k(vectors.filter(F.col("vec_id") % 50 == 0))
