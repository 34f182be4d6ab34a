import random
from collections import Counter

from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    random_words,
)
from tillroll.llm.tables import TEXT_DEFAULTS
from tillroll.llm.topics import ClusteringSettings, with_topics


def test_recovers_synthetic_topics_across_languages(spark):
    rng = random.Random(1)
    language_words = [random_words(rng, 150) for _ in range(3)]
    topic_words = [random_words(rng, 60) for _ in range(5)]

    def generate_text(doc_id: int) -> str:
        return " ".join(
            rng.choices(language_words[doc_id % 3], k=160)
            + rng.choices(topic_words[doc_id % 5], k=40)
        )

    texts = [generate_text(doc_id) for doc_id in range(900)]
    # Topic words appear only at the very end of this document.
    texts[0] = f"{language_words[0][0]} " * 100_000 + " ".join(topic_words[0])
    settings = ClusteringSettings(n_topics=5, sample_rows=200)
    rows_by_id = by_id(
        with_topics(create_documents_df(spark, texts), col("doc_id") % 3, settings)
    )
    assert [rows_by_id[doc_id].n_tokens for doc_id in (0, 1)] == [100_060, 200]
    topic_pair_counts = Counter(
        (doc_id % 5, row.topic) for doc_id, row in rows_by_id.items()
    )
    assert len(topic_pair_counts) == len({topic for _, topic in topic_pair_counts}) == 5


def test_preserves_edge_case_rows_and_session_config(spark, configured):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "X")]
    docs_df = create_documents_df(spark, rows).withColumn("topic", lit("replaced"))
    with configured(TEXT_DEFAULTS):
        for key in TEXT_DEFAULTS:
            spark.conf.unset(key)
        original_conf = spark.conf.getAll
        actual = with_topics(docs_df, lit(None)).collect()
        assert spark.conf.getAll == original_conf
    assert Counter(row[:-2] for row in actual) == Counter(
        (doc_id, *CONFLICTING_COLUMNS) for doc_id, _ in rows
    )
    assert {row.doc_id for row in actual if row.topic is None} == {0, 1, 2}
    assert len({row.topic for row in actual if row.doc_id in (3, None)}) == 1
    assert with_topics(docs_df.limit(0), lit(None)).collect() == []
