"""Jobs that apply the operators to the tables in a corpus folder and return per-row results.

The folder holds ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``conversations`` or
``files`` as ``<name>.parquet``. Jobs that train a model hold out one fold of the documents and flag
it as ``held_out``, so that their results show how the model performs on unseen text.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress.llm.chat import format_conversations, digest_conversations
from tallypress.llm.decontamination import find_contamination
from tallypress.llm.language import fit_languages, identify_languages
from tallypress.llm.licenses import scan_licenses
from tallypress.llm.neighbours import build_index, find_nearest_neighbours
from tallypress.llm.pieces import encode_pieces
from tallypress.llm.reply_trees import conversations_to_trees
from tallypress.llm.simhash import find_near_duplicate_groups
from tallypress.llm.suffix_tree import fit_suffix_tree, score_texts
from tallypress.llm.token_counts import Vocabulary, count_tokens
from tallypress.llm.toxicity import fit_toxicity, score_toxicity
from tallypress.sources.outputs import OutputFolder
from tallypress.sources.tables import Source, find_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus(spark: SparkSession, source: Source, name: str) -> DataFrame:
    location = find_table(spark, source, name)
    return (
        location.read(name)
        if isinstance(location, OutputFolder)
        else spark.read.parquet(location)
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Resolve ``name`` in ``folder`` (default ``$TOKENIZER_DIR``).

    The file only needs to exist on the machine that submits the job.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(folder, name)


def held_out(num_folds: int, fold: int) -> Column:
    """Flag documents assigned to ``fold`` by the CRC-32 of their id string. Null ids give false."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def contamination_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report how many words of each document match 13-word benchmark windows, and which items."""
    docs, benchmark = (
        read_corpus(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def text_probabilities(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree trained on 6 of 7 folds."""
    docs = read_corpus(spark, source, "documents")
    is_held_out = held_out(7, 2)
    tree = fit_suffix_tree(docs.filter(~is_held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 3 of 4 folds."""
    docs = read_corpus(spark, source, "documents")
    is_held_out = held_out(4, 2)
    model = fit_toxicity(
        docs, read_corpus(spark, source, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out, "score", "predicted"
    )


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 2 of 3 folds."""
    docs = read_corpus(spark, source, "documents")
    is_held_out = held_out(3, 1)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select("doc_id", is_held_out, "lang_pred", "score", "rejected")


def formatted_chats(spark: SparkSession, source: Source) -> DataFrame:
    """Format each conversation as one text with turn markers, along with the spans to train on."""
    return format_conversations(
        conversations_to_trees(read_corpus(spark, source, "conversations"))
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format flat conversations, and compute digests of the resulting turns and loss mask."""
    digests = digest_conversations(
        format_conversations(conversations_to_trees(conversations))
    )
    return digests.withColumnRenamed("tree_id", "conv_id").drop("branch")


def file_licenses(spark: SparkSession, source: Source) -> DataFrame:
    """Detect each file's licence from its own notice or the nearest licence file up the tree."""
    return scan_licenses(read_corpus(spark, source, "files"))


def near_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's SimHash in hex and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def similar_embeddings(
    spark: SparkSession, source: Source, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of ``query_every``."""
    vectors = read_corpus(spark, source, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return find_nearest_neighbours(build_index(vectors), queries)


def document_lengths(
    spark: SparkSession,
    source: Source,
    tokenizers: str | None = None,
    cache: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    vocabulary = Vocabulary.from_file(
        resolve_tokenizer_path(BYTE_VOCABULARY, tokenizers)
    )
    counts = count_tokens(read_corpus(spark, source, "documents"), vocabulary, cache)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def encode_and_decode(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return each document's token ids and offsets, with digests of the ids and decoded text."""
    model = resolve_tokenizer_path(PIECE_MODEL, tokenizers).read_bytes()
    return encode_pieces(docs, model, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
        "offsets",
    )


def piece_digests(
    spark: SparkSession, source: Source, tokenizers: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text, plus source bytes spanned."""
    encoded = encode_and_decode(read_corpus(spark, source, "documents"), tokenizers)
    spanned_bytes = F.element_at("offsets", -1) - F.element_at("offsets", 1)
    return encoded.withColumn("spanned_bytes", spanned_bytes.cast("long")).drop(
        "ids", "offsets"
    )
