"""Test batch word tokenization and hashing."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallypress.llm.batches import iter_text_blocks
from tallypress.llm.words import ALPHANUMERIC_TABLE, WHITESPACE_TABLE, Words

texts = st.lists(st.text("aAb1_ \n\x00é", max_size=40).map(str.encode), max_size=6)


@pytest.mark.parametrize(
    ("alphabet", "pattern"),
    [(WHITESPACE_TABLE, rb"\S+"), (ALPHANUMERIC_TABLE, rb"[0-9a-z\x80-\xff]+")],
    ids="sa",
)
@given(texts)
def test_words_and_hashes_match_regex_tokenization(alphabet, pattern, block):
    expected = [re.findall(pattern, text.lower()) for text in block]
    all_words = [word for text_words in expected for word in text_words]
    words = Words(block, alphabet)
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    assert [words.phrase(n, n + 1) for n in range(len(all_words))] == all_words
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_similar_long_words_have_distinct_hashes():
    base = b"abcdefgh12345678" * 40
    mutations = [base[:i] + b"x" + base[i + 1 :] for i in range(len(base))]
    variants = [base, base[8:] + base[:8], base + b"\x00", base[:-1]]
    assert len(set(Words(mutations + variants, WHITESPACE_TABLE).hashes())) == len(
        mutations + variants
    )


def test_blocks_preserve_text_boundaries_and_order():
    sizes = [0, 3, 500, 0, 0, 40, 40, 40, 0]
    batch = pa.record_batch({"text": [b"x" * size for size in sizes]})
    blocks = [block for _, block in iter_text_blocks([batch, batch[:0]], 64)]
    assert [len(text) for block in blocks for text in block] == sizes
    assert len(blocks) > 2 and all(blocks)
