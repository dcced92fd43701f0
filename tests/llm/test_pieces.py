"""Test that token IDs, offsets and decoded texts match the sentencepiece library."""

import itertools
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tallypress.llm import pieces
from tallypress.llm.jobs import PIECE_MODEL, resolve_tokenizer_path
from tallypress.llm.piece_normaliser import Normaliser
from tallypress.llm.pieces import decode_pieces, encode_pieces
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_documents_df, make_edge_case_documents


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(PIECE_MODEL).read_bytes()


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field whose tag and length each fit in one varint byte."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def rules(rule_name):
    return sentencepiece.SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_model_proto()


def make_edge_case_texts():
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "\t",
        "\n",
        "　",
        "​",
        "\x01",
        "\x00",
        "▁",
        "word",
        "A",
        "e",
        "12",
    ]
    fragments += [
        "́",
        "̣",
        "ﬃ",
        "㈱",
        "ｶ",
        "ﾞ",
        "ᄀ",
        "ᅡ",
        "ᆨ",
        "¨",
        "ﷺ",
        "😀",
        "𓀀",
        "<s>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(1500)]


def assert_encoding_matches_sentencepiece(model):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoder = pieces._Encoder(model, Normaliser.of_model(model), begin_and_end=False)
    for text in make_edge_case_texts():
        ids, offsets = encoder.encode(text.encode())
        expected = processor.encode_as_offset_mapping(text.encode())
        assert ids.tolist() == expected["ids"], repr(text)
        assert list(itertools.pairwise(offsets.tolist())) == expected["offsets"], repr(
            text
        )


@pytest.mark.parametrize("name", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize(("add", "squeeze"), [(1, 0), (1, 1), (0, 1)])
def test_ids_and_offsets_match_across_normalisation_settings(model, name, add, squeeze):
    normaliser_spec = encode_protobuf_field(
        3, bytes([3 << 3, add, 4 << 3, squeeze, 5 << 3, 1])
    )
    assert_encoding_matches_sentencepiece(
        model + (rules(name) if name else b"") + normaliser_spec
    )


def build_minimal_model(*extra_pieces):
    """Build a small model without byte fallback. Piece types: 1 normal, 2 unknown, 4 user-defined."""
    vocab = [("<unk>", 2), ("▁", 1), ("word", 1), ("e", 1), *extra_pieces]
    entries = (
        encode_protobuf_field(1, text.encode()) + bytes([3 << 3, piece_type])
        for text, piece_type in vocab
    )
    return b"".join(encode_protobuf_field(1, entry) for entry in entries)


@pytest.mark.parametrize("space_is_suffix", [0, 1])
def test_preserves_offsets_of_unknown_pieces(space_is_suffix):
    trainer_spec = encode_protobuf_field(2, bytes([0xC0, 0x01, space_is_suffix]))
    assert_encoding_matches_sentencepiece(
        build_minimal_model(("<s>", 4)) + trainer_spec + rules("nmt_nfkc")
    )


def test_rejects_user_defined_piece_altered_by_normalisation():
    with pytest.raises(ValueError, match="alters the piece"):
        Normaliser.of_model(build_minimal_model(("ﬃ", 4)) + rules("nmt_nfkc"))


def test_encodes_and_decodes_edge_case_rows_without_truncation(spark, model):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = make_edge_case_documents("Hello, wörld 𓀀")
    expected = []
    for doc_id, text in rows:
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        spans = processor.encode_as_offset_mapping((text or "").encode())["offsets"]
        offsets = [0, 0, *(end for _, end in spans), len((text or "").encode())]
        expected.append((doc_id, ids, offsets, processor.decode(ids)))
    encoded_df = encode_pieces(make_documents_df(spark, rows), model)
    assert_rows_equal(
        encoded_df.withColumn("decoded", decode_pieces(F.col("ids"), model)), expected
    )


def test_handles_invalid_utf8_null_ids_and_empty_input(spark, model):
    # The text is intentionally invalid UTF-8.
    encoded_df = encode_pieces(
        spark.sql("SELECT 'x' AS doc_id, string(X'61FF') AS text"), model
    )
    null_ids = F.lit(None).cast("array<int>")
    decoded_df = encoded_df.select(
        *[decode_pieces(ids, model) for ids in (F.col("ids"), null_ids)]
    )
    assert_rows_equal(decoded_df, [("a�", "")])
    assert_rows_equal(encode_pieces(make_documents_df(spark, []), model), [])
