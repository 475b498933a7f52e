"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the corpus's other
tables. All but the last preserve their input columns and deduplicate by ``doc_id``: rows with a null key are
dropped, and among duplicates the row whose text sorts last is kept. Null text is treated as empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import find_benchmark_matches
from forecourt.llm.near_duplicates import find_near_duplicates
from forecourt.llm.packing import pack_pieces, tokenize_into_pieces
from forecourt.llm.quality import fit_quality
from forecourt.llm.repeats import deduplicate_substrings
from forecourt.llm.tables import prepare_join_side, deduplicate_by_key, read_table
from forecourt.sources.files import write_parquet
from forecourt.workspace import scratch_folder, scratch_scope


def _exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    filtered_df = deduplicate_by_key(docs, "doc_id", "text").join(
        prepare_join_side(excluded_df.select("doc_id")), "doc_id", "left_anti"
    )
    return filtered_df.to(docs.schema)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Keep all documents if none is labelled."""
    return fit_quality(docs, read_table(spark, sf_dir, "labels")).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster with 80% similarity on five-word shingles. Blank texts are all kept."""
    return _exclude_docs(docs, find_near_duplicates(docs).filter(~F.col("kept")))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 200 bytes or more, keeping the first occurrence, and drop documents this empties."""
    deduplicated_df = deduplicate_substrings(docs)
    return (
        deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduplicated_df
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, verbatim or with different numbers, names or units."""
    return _exclude_docs(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a packed 4,096-token sequence."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    A stage's intermediate files are deleted as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_path = scratch_folder(spark)
        with scratch_scope(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), output_path)
    return docs
