"""Queries that run each operator with its default settings on a full table in a data directory.

The directory contains ``documents`` (doc_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding), each a Parquet file or directory named ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.llm import (
    jaccard_join,
    language_model,
    packing,
    piece_sampling,
    pii,
    quality_rules,
    secret_scan,
)
from freguesia.llm.html_extraction import MainTextExtractor
from freguesia.llm.neighbours import nearest_neighbours
from freguesia.llm.piece_lattice import Pieces
from freguesia.llm.quality_classifier import QualityClassifier
from freguesia.llm.spans import listing, filter_spans_by_kind
from freguesia.llm.tokenizing import tokenize_documents
from freguesia.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    get_vocabulary_path,
)
from freguesia.runtime import parallelism


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it has too few partitions to use every core."""
    df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")
    return (
        df.repartition(parallelism(spark))
        if df.rdd.getNumPartitions() < parallelism(spark)
        else df
    )


def _build_findings_report(
    findings_df: DataFrame, base_kinds: tuple[str, ...]
) -> DataFrame:
    spans = F.col("spans")
    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(listing(filter_spans_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        listing(spans).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model built from all other documents."""
    return language_model.score_leave_one_out(read_table(spark, data_dir, "documents"))


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample one SentencePiece encoding per document and report whether it round-trips to the original text."""
    pieces = Pieces.load(get_vocabulary_path(SENTENCEPIECE_FILE, tokenizer_dir))
    encoded_df = piece_sampling.encode(read_table(spark, data_dir, "documents"), pieces)
    n_pieces = F.array_size("piece_ids").cast("long").alias("n_pieces")
    return encoded_df.select("doc_id", n_pieces, "lossless", "piece_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the corpus's weak labels and return each document's score and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    return (
        QualityClassifier.train(docs)
        .classify(docs)
        .select("doc_id", "quality_score", "kept")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by base kind, a digest of its base spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    scanner = secret_scan.SecretScanner(secret_scan.find_common_identifiers(docs))
    return _build_findings_report(scanner.find(docs), secret_scan.BASE_KINDS)


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks_df = tokenize_documents(
        read_table(spark, data_dir, "documents"),
        get_vocabulary_path(BYTE_BPE_FILE, tokenizer_dir),
    )
    return packing.pack(chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = MainTextExtractor.standard(spark).extract(
        read_table(spark, data_dir, "pages")
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and the result of the rules' weighted vote."""
    return quality_rules.evaluate_quality(read_table(spark, data_dir, "documents"))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by base kind, a digest of its base spans, and all spans."""
    findings_df = pii.PersonalDataFinder.standard(spark).find(
        read_table(spark, data_dir, "documents")
    )
    return _build_findings_report(findings_df, pii.BASE_KINDS)


def embedding_neighbours(
    spark: SparkSession, data_dir: str, one_in: int = 50, k: int = 5
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is divisible by ``one_in``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % one_in == 0), embeddings, k
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the minimum id in its near-duplicate group."""
    return jaccard_join.near_copy_groups(read_table(spark, data_dir, "documents"))
