import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    read_table_rows,
)
from tillroll.llm.queries import document_token_counts
from tillroll.llm.token_counts import pretoken_pieces, token_counts
from tillroll.llm.tokenizing import Vocabulary

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"
TRICKY_PARTS = [
    *" \n\t\r.,'<aZé1\u00a0\u0085\u2003\u3000\u0301\x1cΣ€",
    "  ",
    "'s",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(st.sampled_from(TRICKY_PARTS) | st.text(max_size=2)).map(
    "".join
)


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def count_bytes_and_tokens(tokenizer: Tokenizer, text: str | None) -> tuple[int, int]:
    text = text or ""
    return len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module", params=[BYTE_LEVEL, WORD_ENDS])
def both(request, spark):
    return Vocabulary(spark, request.param), load_reference_tokenizer(request.param)


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TRICKY_TEXTS, min_size=1, max_size=4))
@example(texts=["\n\n", "0"])
def test_splitting_text_preserves_token_ids(both, texts):
    vocabulary, tokenizer = both
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = vocabulary.text_ids(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected
    pretokens, _ = vocabulary.pretokens(pa.array(texts))
    assert vocabulary.encode(pretokens.dictionary_decode()).flatten().tolist() == sum(
        expected, []
    )


@pytest.mark.parametrize("broadcast", [0, 40])
def test_counts_match_reference_with_and_without_broadcast(spark, both, broadcast):
    vocabulary, tokenizer = both
    texts = [*EDGE_CASE_TEXTS, ", ".join(random_words(random.Random(1), 300) * 100)]
    rows = [*enumerate(texts), (3, "x"), (3, "another text"), (None, "no id")]
    actual_df = token_counts(
        create_documents_df(spark, rows), vocabulary, broadcast_pretokens=broadcast
    )
    assert_same_rows(
        actual_df,
        [(doc_id, *count_bytes_and_tokens(tokenizer, text)) for doc_id, text in rows],
    )


def test_job_flags_documents_over_token_limit(spark, small_dir):
    tokenizer = load_reference_tokenizer(BYTE_LEVEL)
    docs = read_table_rows(small_dir, "documents")
    counts = [
        (doc["doc_id"], *count_bytes_and_tokens(tokenizer, doc["text"])) for doc in docs
    ]
    expected = [(*row, row[-1] > 1024) for row in counts]
    assert_same_rows(document_token_counts(spark, small_dir), expected)


def test_each_distinct_pretoken_has_one_row(spark):
    docs_df = create_documents_df(spark, ["the cat's hat!", "a cat"])
    expected = [("the", 1), (" cat", 2), ("'s", 1), (" hat", 1), ("!", 1), ("a", 1)]
    actual_df = pretoken_pieces(docs_df, Vocabulary(spark, BYTE_LEVEL))
    assert_same_rows(actual_df, [(*row, 1) for row in expected])


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_text_has_zero_counts(spark, texts):
    actual_df = token_counts(
        create_documents_df(spark, texts), Vocabulary(spark, BYTE_LEVEL)
    )
    assert_same_rows(actual_df, [(doc_id, 0, 0) for doc_id in range(len(texts))])


def test_rejects_tokenizer_sensitive_to_split_boundaries(spark, tmp_path):
    tokenizer_config = json.loads(load_reference_tokenizer(BYTE_LEVEL).to_str())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary(spark, str(tmp_path / "prefixed.json"))
