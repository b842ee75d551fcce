"""Build packed training sequences from raw documents: filter, deduplicate, redact PII, tokenise and pack.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <new output folder>

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve
the input columns. The first stage drops null and blank texts, and empty input produces empty output.
Each stage's output is materialised in the shared directory to avoid recomputation downstream.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.llm import jaccard_join, packing, quality_rules
from freguesia.llm.frames import materialise
from freguesia.llm.pii import PersonalDataFinder
from freguesia.llm.quality_classifier import QualityClassifier
from freguesia.llm.queries import read_table
from freguesia.llm.tokenizing import tokenize_documents
from freguesia.llm.vocabularies import BYTE_BPE_FILE, get_vocabulary_path
from freguesia.session import build_session


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents' weak labels and drop the documents it rejects."""
    return QualityClassifier.train(docs).keep_good(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by the quality rule vote."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return jaccard_join.drop_near_duplicate_docs(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists."""
    redacted_df = PersonalDataFinder.standard(spark).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    return packing.pack(tokenize_documents(docs, get_vocabulary_path(BYTE_BPE_FILE)))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a documents table into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="a new folder for the sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(build_session(), arguments.data_dir)).write.parquet(
        arguments.out_dir
    )
