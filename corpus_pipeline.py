"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory.
Every stage except the last preserves its input columns, regardless of their names. Texts are never
truncated, and empty input produces empty output. Every stage can run standalone, so each one calls
`tune_for_texts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, xxhash64

from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.personal_data import fit_span_classifiers, redact
from tillroll.llm.quality import fit_quality
from tillroll.llm.queries import (
    MIN_QUALITY_SCORE,
    sample_mixture,
    training_sequences,
    trusted_documents,
)
from tillroll.llm.spreading import anti_join
from tillroll.llm.tables import read_table, materialize_step, tune_for_texts
from tillroll.sources.workspace import new_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    The score depends only on the text (null is treated as empty), so duplicate rows are kept or
    dropped together. Documents scoring exactly the threshold are kept.
    """
    tune_for_texts(spark)
    _, scores = fit_quality(docs, trusted_documents(spark, sf_dir))
    rejected = scores.where(col("score") < MIN_QUALITY_SCORE)
    return anti_join(docs, xxhash64("doc_id", "text"), rejected.select("digest"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates.

    Rows that share an ID are reduced to one. Rows with a null ID or no words are never treated
    as near duplicates.
    """
    tune_for_texts(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with tags and recompute `n_chars`, preserving all rows and nulls."""
    tune_for_texts(spark)
    redacted = redact(docs, fit_span_classifiers(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target proportions of sources, languages and learned topics.

    A null source or language is its own category, and a null text has zero tokens. Rows with the
    same ID, including null, share one random draw.
    """
    tune_for_texts(spark)
    # xxhash64 skips nulls, so add a null flag to distinguish a null source from a null language.
    digest = xxhash64("doc_id", "source", "lang", isnull("source"), "text")
    mixture = sample_mixture(
        docs.select(digest.alias("digest"), "doc_id", "source", "lang", "text")
    )
    return anti_join(docs, digest, mixture.where("NOT selected").select("digest"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into padded token ID sequences. Null or empty text yields only an end token."""
    tune_for_texts(spark)
    return training_sequences(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, sequences_dir: str | None = None
) -> DataFrame:
    """Run all stages on a corpus, materializing each stage's output as input to the next.

    The sequences are written to a new directory that persists after the session ends, then read
    back and returned. By default it is created under the shared directory and its name is logged.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dirs = [None] * (len(STAGES) - 1) + [
        sequences_dir or new_output_folder(spark, "sequences")
    ]
    for (_, stage), output_dir in zip(STAGES, output_dirs):
        docs = materialize_step(spark, lambda: stage(spark, docs, sf_dir), output_dir)
    return docs
