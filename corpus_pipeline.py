"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the previous stage's output and the directory containing the other corpus tables.
Every stage except the last is a filter that preserves the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallypress.llm.decontamination import drop_contaminated
from tallypress.llm.jobs import encode_and_decode, read_corpus
from tallypress.llm.language import drop_unrecognised, fit_languages
from tallypress.llm.simhash import drop_near_duplicates
from tallypress.llm.toxicity import drop_toxic, fit_toxicity
from tallypress.support.scratch import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_corpus(spark, sf_dir, "labels")))


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's language profiles."""
    return drop_unrecognised(docs, fit_languages(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash cluster, linked by Hamming distance <= 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their text overlapping the benchmark."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, byte offsets, and digests of the ids and decoded text."""
    return encode_and_decode(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage.

    A stage's scratch tables and intermediate input are deleted once its output is written.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(folder.location)
        docs = spark.read.schema(result_df.schema).parquet(folder.location)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
