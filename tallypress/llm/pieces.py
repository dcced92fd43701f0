"""Encode and decode text with a SentencePiece model, tracking each token's source offsets.

Text is normalised outside the model to record the source offset of every byte. The model then only
tokenises the normalised text, and token lengths are mapped through those offsets to source spans.
This allows labels on the original text, such as PII or a loss mask, to be aligned with tokens.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.llm.batches import (
    to_list_array,
    iter_list_rows,
    iter_text_blocks,
    encode_utf8,
)
from tallypress.llm.piece_normaliser import Normaliser, disable_normalisation


def encode_pieces(
    docs: DataFrame, model: bytes, begin_and_end: bool = True, decode: bool = False
) -> DataFrame:
    """Tokenise each row with a serialised ``model``, returning ``doc_id``, ``ids`` and ``offsets``.

    Token ``i`` spans the UTF-8 bytes from ``offsets[i]`` up to ``offsets[i + 1]``. BOS and EOS ids
    are added with empty spans if ``begin_and_end`` is set and the model defines them. If one
    character produces several tokens, its span is assigned to the last.

    With ``decode``, the same pass adds the ``decoded`` text and ``ids_sha256``, the digest of the
    ids in the training shard format (little-endian 32-bit integers).

    Null text is treated as empty, and invalid UTF-8 is repaired before encoding. Text is never
    truncated or chunked. Document ids may be null or duplicated.
    """
    normaliser = Normaliser.of_model(model)

    def encode_batches(batches):
        encoder = _Encoder(model, normaliser, begin_and_end)
        decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for block, texts in iter_text_blocks(batches):
            ids, offsets = zip(*map(encoder.encode, texts))
            columns = {"ids": to_list_array(ids), "offsets": to_list_array(offsets)}
            if decode:
                columns["decoded"] = [decoder.decode(row.tolist()) for row in ids]
                columns["ids_sha256"] = [
                    sha256(row.astype("<u4")).hexdigest() for row in ids
                ]
            yield pa.record_batch({"doc_id": block["doc_id"], **columns})

    return docs.select("doc_id", encode_utf8(F.make_valid_utf8("text"))).mapInArrow(
        encode_batches,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "ids array<int>, offsets array<int>"
        + ", decoded string, ids_sha256 string" * decode,
    )


def decode_pieces(ids: Column, model: bytes) -> Column:
    """Decode a column of token id arrays to text. A null array decodes to an empty string."""

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        return pa.array(
            [decoder.decode(row.tolist()) for row in iter_list_rows(id_lists)],
            pa.string(),
        )

    return decode(ids)


class _Encoder:
    def __init__(self, model: bytes, normaliser: Normaliser, begin_and_end: bool):
        self._normaliser = normaliser
        self._cutter = tokeniser = sentencepiece.SentencePieceProcessor(
            model_proto=disable_normalisation(model)
        )
        vocab_ids = list(range(tokeniser.get_piece_size()))
        sizes = [len(piece.encode()) for piece in tokeniser.id_to_piece(vocab_ids)]
        self._sizes = np.where(tokeniser.is_byte(vocab_ids), 1, sizes)
        self._unknown = tokeniser.unk_id()
        self._begin, self._end = (
            np.array([token_id] if begin_and_end and token_id >= 0 else [], np.int32)
            for token_id in (tokeniser.bos_id(), tokeniser.eos_id())
        )

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        normalised, source_offsets = self._normaliser.align(text)
        ids = np.array(self._cutter.encode(normalised), np.int32)
        sizes = self._sizes[ids]
        if self._unknown in ids:
            # Unknown tokens have no fixed length, so take the lengths from the piece strings.
            pieces = self._cutter.encode_as_pieces(normalised.decode())
            sizes = [len(piece.encode()) for piece in pieces]
        sizes = np.concatenate(
            [[0], np.zeros_like(self._begin), sizes, np.zeros_like(self._end)]
        )
        return (
            np.concatenate([self._begin, ids, self._end]),
            source_offsets[np.cumsum(sizes)],
        )
