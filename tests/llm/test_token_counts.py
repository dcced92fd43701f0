"""Test that cached token counts match the reference tokenizer libraries."""

import random

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tallypress.llm.jobs import BYTE_VOCABULARY, PIECE_MODEL, resolve_tokenizer_path
from tallypress.llm.token_counts import Vocabulary, count_tokens
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_documents_df, make_edge_case_documents


def make_reference_token_counter(name):
    path = str(resolve_tokenizer_path(name))
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def vocabulary(name=BYTE_VOCABULARY):
    return Vocabulary.from_file(resolve_tokenizer_path(name))


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, "word_bpe_49k.json", PIECE_MODEL])
def test_batch_counts_match_per_text_counts(name):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "\u0085",
        "\x1c",
        "'s",
        "'",
        "s",
        "12",
    ]
    fragments += [
        "word",
        "É",
        "я",
        "😀",
        "字",
        "...",
        "<|endoftext|>",
        "<|end",
        "\x00",
        "́",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    counts = vocabulary(name).counter()([text.encode() for text in texts])
    assert list(counts) == list(map(make_reference_token_counter(name), texts))
    assert list(vocabulary(name).counter()([b""])) == [0]


def test_counts_tokens_in_edge_case_rows_independently(spark):
    rows = make_edge_case_documents("before<|endoftext|> after")
    reference_counter = make_reference_token_counter(BYTE_VOCABULARY)
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text), False)
        for doc_id, text in rows
    ]
    assert_rows_equal(
        count_tokens(make_documents_df(spark, rows), vocabulary()), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def count_with_cache(texts, name=BYTE_VOCABULARY, **kwargs):
        docs_df = make_documents_df(spark, list(enumerate(texts)))
        counts_df = count_tokens(docs_df, vocabulary(name), str(tmp_path), **kwargs)
        return [row[2:] for row in sorted(counts_df.collect())], len(
            pq.read_table(tmp_path)
        )

    assert count_with_cache(["one two"] * 30 + [None, ""]) == (
        [(2, False)] * 30 + [(0, False)] * 2,
        2,
    )
    assert count_with_cache([" one two ", "three"], normalise=F.trim) == (
        [(2, True), (1, False)],
        3,
    )
    assert count_with_cache(["three"]) == ([(1, True)], 3)
    assert count_with_cache(["three"], PIECE_MODEL) == ([(1, False)], 4)


def test_handles_invalid_utf8_and_empty_input(spark):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    reference_counter = make_reference_token_counter(BYTE_VOCABULARY)
    assert_rows_equal(
        count_tokens(docs_df, vocabulary()), [(1, 4, reference_counter("a�"), False)]
    )
    assert_rows_equal(count_tokens(make_documents_df(spark, []), vocabulary()), [])
