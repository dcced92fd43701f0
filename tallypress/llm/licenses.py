"""Detect each file's licence from its own notice, falling back to the nearest ancestor licence file.

Licence-related passages are matched against templates by cosine similarity of sparse TF-IDF vectors
over unigrams and bigrams. Passages are deduplicated across files before matching.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallypress.llm.batches import iter_text_blocks, encode_utf8
from tallypress.llm.joins import NARROW_ROW_BYTES, broadcast_or_salted_join
from tallypress.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tallypress.support.frames import repartition_by
from tallypress.support.scratch import materialize, materialize_with_count
from tallypress.support.skew import skew_join

# SPDX value for a licence that could not be determined.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)"
    r"([-_][a-z0-9-]+(\.[0-9]+)*|\.lesser|\.lib)?(\.(txt|md|rst))?\z"
)
# A line is licence-related if its lowercased text contains any of these substrings.
_LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "public domain",
    "creative commons",
    "cc0 1.0",
    "permission",
    "redistribut",
    "warrant",
)
_COMMENT = re.compile(r"\s*(#|//|/\*|\*|--|;|%|<!--|\.\.\s)")
_SENTENCE_END = re.compile(r"[.!?;]\s+(?![0-9])")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the licence of each row in ``files`` (``doc_id``, ``path``, ``text``).

    ``templates`` are (licence, text) pairs. Each file's full text is searched for licence-related
    sentences, lines, paragraphs and comments. Licence files (LICENSE, COPYING, etc.) are also
    compared as a whole. A passage matches its most similar template if the cosine similarity is at
    least ``min_similarity``. Each file takes the match with the highest term overlap; a bare "all
    rights reserved" notice is used only if nothing else matches. Ties are broken by licence name.

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``origin`` and ``license_dir``. The
    origin is ``own``, ``inherited`` (from the licence files in ``license_dir``) or ``none``, and
    columns that do not apply are null. Multiple licences in one directory are joined with ``AND``.
    An unmatched licence file is reported as ``NOASSERTION`` and still overrides parent directories.

    Empty and ``.`` path segments are ignored. A file with a null path inherits no licence, and null
    or empty text has no notice. Rows with a duplicate id or path are each matched on their own text.
    """
    key = F.struct("doc_id", "path", F.xxhash64("text").alias("text_hash")).alias("key")
    is_license = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    ).alias("is_license")
    scanned = materialize(
        _with_passages(files.select(key, is_license, encode_utf8())).withColumn(
            "directory", _directory_segments(F.col("key.path"))
        ),
        "passages",
    )
    passages = scanned.select("key", F.explode("passages").alias("passage")).withColumn(
        "digest", F.unhex(F.sha2("passage", 256))
    )
    unique_passages = passages.select("digest", "passage").distinct()
    matches, match_count = materialize_with_count(
        _match_templates(unique_passages, templates, min_similarity), "matches"
    )
    match_priority = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED, -F.col("overlap"), "license"
    )
    notices = (
        broadcast_or_salted_join(
            passages.drop("passage"),
            matches,
            2 * match_count * NARROW_ROW_BYTES,
            ["digest"],
        )
        .groupBy("key")
        .agg(F.min_by(F.struct("license", "similarity"), match_priority).alias("own"))
    )
    unknown_license = F.struct(
        F.lit(UNRECOGNISED).alias("license"), F.lit(0.0).alias("similarity")
    )
    classified = materialize(
        scanned.drop("passages")
        .join(notices, "key", "left")
        .withColumn(
            "own", F.coalesce("own", F.when(F.col("is_license"), unknown_license))
        ),
        "notices",
    )
    return skew_join(
        classified, _find_licensed_ancestors(classified), ["directory"], "left"
    ).selectExpr(
        "key.doc_id",
        "key.path",
        "coalesce(own, above).license AS license",
        "coalesce(own, above).similarity AS similarity",
        "CASE WHEN own IS NOT NULL THEN 'own' WHEN above IS NOT NULL THEN 'inherited' "
        "ELSE 'none' END AS origin",
        "if(own IS NULL, array_join(ancestor, '/'), NULL) AS license_dir",
    )


def _directory_segments(path: Column) -> Column:
    """Split a path into directory segments, excluding the file name."""
    segments = F.split(F.regexp_replace(path, r"(^|/)[^/]*\z", ""), "/")
    return F.filter(segments, lambda segment: ~segment.isin("", "."))


def _with_passages(files: DataFrame) -> DataFrame:
    def find_passages(batches):
        for block, texts in iter_text_blocks(batches):
            passages_per_file = [
                sorted(
                    set(_extract_passages(text.decode(errors="replace"), is_license))
                )
                for text, is_license in zip(texts, block["is_license"].to_pylist())
            ]
            passages = pa.array(passages_per_file, pa.list_(pa.string()))
            yield block.drop_columns("text").append_column("passages", passages)

    schema = f"key {files.schema['key'].dataType.simpleString()}, is_license boolean"
    return files.mapInArrow(find_passages, f"{schema}, passages array<string>")


def _extract_passages(text: str, include_full_text: bool) -> Iterator[str]:
    if include_full_text:
        yield text
    if not _has_license_keyword(text):
        return
    lines = text.splitlines()
    for line in filter(_has_license_keyword, lines):
        yield line
        yield from filter(_has_license_keyword, _SENTENCE_END.split(line))
    for predicate in (_COMMENT.match, str.strip):
        for in_block, block in groupby(lines, lambda line: bool(predicate(line))):
            if in_block and _has_license_keyword(passage := "\n".join(block)):
                yield passage


def _has_license_keyword(text: str) -> bool:
    return any(map(text.lower().__contains__, _LICENSE_KEYWORDS))


def _compute_term_frequencies(
    df: DataFrame, keys: Sequence[str], text: str
) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram, hashed as ``term``."""
    # Treat a version number such as 2.0 as a single token.
    words_expr = (
        rf"regexp_extract_all(lower({text}), r'[0-9]+(\.[0-9]+)*+|\p{{L}}+', 0)"
    )
    return (
        df.selectExpr(*keys, f"{words_expr} AS words")
        .selectExpr(
            *keys,
            "inline(arrays_zip(words, slice(words, 2, size(words)))) (word, next)",
        )
        .selectExpr(*keys, "explode(array(word, concat(word, ' ', next))) AS term")
        .filter("term IS NOT NULL")
        .groupBy(*keys, F.expr("xxhash64(replace(term, 'licenc', 'licens')) AS term"))
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _build_postings(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a posting per ``template`` and ``term``, with ``idf`` and L2-normalised weight ``unit``."""
    templates_df = spark.createDataFrame(
        pa.table(
            [range(len(templates)), *zip(*templates)] if templates else [[], [], []],
            schema=pa.schema(
                {"template": pa.int64(), "license": pa.string(), "text": pa.string()}
            ),
        )
    )
    # The templates come from an in-memory list, so they fit in one partition, which avoids shuffles.
    term_frequencies = _compute_term_frequencies(
        templates_df.coalesce(1), ["template", "license"], "text"
    )
    licenses_per_term = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    weight = F.col("tf") * F.col("idf")
    return (
        term_frequencies.withColumn(
            "idf", F.log(1 + len(dict(templates)) / licenses_per_term)
        )
        .withColumn(
            "unit",
            weight / F.sqrt(F.sum(weight**2).over(Window.partitionBy("template"))),
        )
        .drop("tf")
    )


def _match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best ``license`` per ``digest``, with its ``similarity`` and weighted ``overlap``.

    IDF is computed over the template licences only, so a match does not depend on the other files.
    Out-of-vocabulary terms get the same IDF as terms that appear in exactly one licence.
    """
    postings, posting_count = materialize_with_count(
        _build_postings(passages.sparkSession, templates), "templates"
    )
    size_bytes = 2 * posting_count * NARROW_ROW_BYTES
    # All later aggregations group by passage, so repartitioning here avoids reshuffling the terms.
    terms = _compute_term_frequencies(
        repartition_by(passages, ["digest"]), ["digest"], "passage"
    )
    weight = F.col("tf") * F.coalesce("idf", F.log(F.lit(1 + len(dict(templates)))))
    known_terms = (
        broadcast_or_salted_join(
            terms,
            postings.select("term", "idf").distinct(),
            size_bytes,
            ["term"],
            "left",
        )
        .withColumn("weight", weight)
        .groupBy("digest")
        .agg(
            F.expr("sqrt(sum(weight * weight)) AS norm"),
            F.expr(
                "sqrt(sum(weight * weight) FILTER (WHERE idf IS NOT NULL)) AS known_norm"
            ),
            F.expr(
                "collect_list((term, weight)) FILTER (WHERE idf IS NOT NULL) AS known"
            ),
        )
        # Prune early: known_norm / norm is an upper bound on a passage's cosine similarity.
        .filter(F.col("known_norm") >= (min_similarity - 1e-9) * F.col("norm"))
        .select("digest", "norm", F.inline("known"))
    )
    return (
        broadcast_or_salted_join(known_terms, postings, size_bytes, ["term"])
        .groupBy("digest", "norm", "template", "license")
        .agg(F.sum(F.col("weight") * F.col("unit")).alias("overlap"))
        # Round so that ties do not depend on floating-point summation order.
        .selectExpr(
            "digest",
            "license",
            "round(overlap / norm, 9) AS similarity",
            "round(overlap, 9) AS overlap",
        )
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("digest")
        .agg(F.expr("min(struct(-similarity, license, similarity, overlap)) AS best"))
        .select("digest", "best.license", "best.similarity", "best.overlap")
    )


def _find_licensed_ancestors(classified: DataFrame) -> DataFrame:
    """Find the nearest ``ancestor`` with licence files for each ``directory``, including itself."""
    licensed_dirs = (
        classified.filter("is_license")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(
            F.expr(
                """struct(array_join(sort_array(collect_set(own.license)), ' AND ') AS license,
                          min(own.similarity) AS similarity) AS above"""
            )
        )
    )
    ancestors_expr = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    directory_ancestors = (
        classified.select("directory")
        .dropna()
        .distinct()
        .selectExpr("directory", f"explode({ancestors_expr}) AS ancestor")
    )
    return (
        skew_join(directory_ancestors, licensed_dirs, ["ancestor"])
        .groupBy("directory")
        .agg(F.expr("max_by(struct(ancestor, above), size(ancestor)) AS nearest"))
        .select("directory", "nearest.*")
    )
