"""Jobs that run each operator on a full table in a corpus directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tillroll.functions.columns import evaluate_once
from tillroll.llm.embedding_dedup import find_embedding_duplicates
from tillroll.llm.jaccard_join import jaccard_components
from tillroll.llm.labelers import ENTITY_TYPES
from tillroll.llm.main_text import extract_main_text
from tillroll.llm.mixing import Marginal, Mixture, TemperedTarget, fit_mixture
from tillroll.llm.packing import assemble_sequences, pack, tokenize_and_split
from tillroll.llm.passages import remove_shared_passages
from tillroll.llm.personal_data import fit_span_classifiers, find_personal_data_spans
from tillroll.llm.quality import fit_quality
from tillroll.llm.tables import read_table, tune_for_texts
from tillroll.llm.token_counts import token_counts
from tillroll.llm.tokenizing import Vocabulary
from tillroll.llm.topics import with_topics

MIN_QUALITY_SCORE = 0.3
# Tokenizer for mixture token counts and training sequences, and its end-of-document token.
TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_texts(spark: SparkSession, corpus: str, table: str = "documents") -> DataFrame:
    """Configure the session with `tune_for_texts` and read a text table."""
    tune_for_texts(spark)
    return read_table(spark, corpus, table)


def similar_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = read_texts(spark, corpus)
    return jaccard_components(docs, shingle_words=3, threshold=0.9)


def document_token_counts(
    spark: SparkSession,
    corpus: str,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context length `limit`."""
    counts = token_counts(read_texts(spark, corpus), Vocabulary(spark, tokenizer))
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def deduplicated_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove paragraphs and passages that also appear in an earlier document."""
    return remove_shared_passages(read_texts(spark, corpus))


def personal_data_report(spark: SparkSession, corpus: str) -> DataFrame:
    """List each document's PII as kind:start:end, with counts and a digest of rule-based spans."""
    docs = read_texts(spark, corpus)
    pii_spans = find_personal_data_spans(col("text"), fit_span_classifiers(docs))
    rule_based_types = [entity.name for entity in ENTITY_TYPES if entity.certain]

    def filter_by_type(name: str) -> Column:
        return F.filter("found", lambda span: span["kind"] == name)

    def format_spans(type_names: list[str]) -> Column:
        spans = concat(*map(filter_by_type, type_names))
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return docs.select("doc_id", evaluate_once(pii_spans).alias("found")).select(
        "doc_id",
        *(
            size(filter_by_type(name)).cast("long").alias(f"n_{name}")
            for name in rule_based_types
        ),
        sha2(format_spans(rule_based_types), 256).alias("base_sha256"),
        format_spans([entity.name for entity in ENTITY_TYPES]).alias("spans"),
    )


def packed_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document segment's position in the training sequences, without token IDs."""
    return _pack_pieces(_tokenize_documents(read_texts(spark, corpus)).drop("ids"))


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into padded `input_ids`, with each segment's length, `doc_id` and `start`.

    The EOS token is also used for padding, which starts after the last segment.
    """
    packed = _pack_pieces(
        _tokenize_documents(docs).select("doc_id", "start", "length", "ids")
    )
    return assemble_sequences(packed, pad_id=EOS_TOKEN_ID, origin=["doc_id", "start"])


def mixed_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's balanced-mixture sampling probability and whether it was sampled."""
    return sample_mixture(
        read_texts(spark, corpus).select("doc_id", "source", "lang", "text")
    )


def sample_mixture(docs: DataFrame) -> DataFrame:
    """Replace each text with its `n_tokens` and inferred `topic`, then sample `balanced_mixture`."""
    vocabulary = Vocabulary(docs.sparkSession, TRAINING_TOKENIZER)
    docs_with_topics = with_topics(
        docs, language=col("lang"), tokens=vocabulary.text_ids
    )
    mixture = balanced_mixture(docs_with_topics, col("n_tokens"), col("topic"))
    return mixture.draw(docs_with_topics, col("doc_id"))


def balanced_mixture(docs: DataFrame, tokens: Column, topic: Column) -> Mixture:
    """Fit a mixture that keeps 60% of tokens, downsampling large sources, languages and topics."""
    marginals = [
        Marginal(col("source"), TemperedTarget(0.5)),
        Marginal(col("lang"), TemperedTarget(0.7)),
        Marginal(topic, TemperedTarget(0.9)),
    ]
    return fit_mixture(docs, tokens, marginals, token_share=0.6)


def duplicate_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.9, keeping one per cluster."""
    return find_embedding_duplicates(
        read_table(spark, corpus, "embeddings"), cosine=0.9
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's probability of being high quality.

    Labels from the 20% `held_out` split are never used.
    """
    _, scores = fit_quality(read_texts(spark, corpus), trusted_documents(spark, corpus))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract each raw web page's main content as plain text, with its length in code points."""
    texts = extract_main_text(read_texts(spark, corpus, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def trusted_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the IDs of documents labelled high quality, excluding the held-out split."""
    labels = read_table(spark, corpus, "labels")
    return labels.where((col("quality") == 1) & ~_is_held_out()).select("doc_id")


def _tokenize_documents(docs: DataFrame) -> DataFrame:
    return tokenize_and_split(
        docs, Vocabulary(docs.sparkSession, TRAINING_TOKENIZER), EOS_TOKEN_ID
    )


def _pack_pieces(segments: DataFrame) -> DataFrame:
    # A segment's first token has no preceding context, so it is excluded from the loss.
    return pack(segments, tokens=col("length"), loss_tokens=col("length") - 1)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
