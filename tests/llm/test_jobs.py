"""Test the corpus jobs and the pipeline against the sample tables."""

import hashlib
import re
import zlib
from statistics import mean

import duckdb
import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from tallypress.llm import jobs, jobs_sql
from tallypress.support.scratch import materialize
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    read_stored_rows,
)
from tests.llm.test_chat import expected_digests
from tests.llm.test_neighbours import brute_force_knn
from tests.llm.test_simhash import brute_force_clusters, plain_fingerprint
from tests.llm.test_token_counts import make_reference_token_counter


def doc_id_crc32(doc_id) -> int:
    return zlib.crc32(str(doc_id).encode())


def run_duckdb_query(sql, source_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()


@pytest.fixture(scope="module")
def texts(sample_tables):
    return dict(read_stored_rows(sample_tables, "documents", "doc_id", "text"))


def test_contamination_matches_sql(spark, sample_tables):
    expected = run_duckdb_query(jobs_sql.CONTAMINATION_REPORT, sample_tables)
    assert any(row[-1] for row in expected)
    assert_rows_equal(jobs.contamination_report(spark, sample_tables), expected)


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample_tables
):
    scored = jobs.text_probabilities(spark, sample_tables).collect()
    assert_rows_equal(
        [row[:-1] for row in scored],
        run_duckdb_query(jobs_sql.UNIGRAM_SCORES, sample_tables),
    )
    assert all(row.held_out == (doc_id_crc32(row.doc_id) % 7 == 2) for row in scored)
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


def test_toxicity_recall_on_held_out_labels(spark, larger_tables):
    scored = jobs.toxicity_scores(spark, larger_tables).collect()
    ids = read_stored_rows(larger_tables, "documents", "doc_id")
    assert_rows_equal(
        [row[:2] for row in scored], [(n, doc_id_crc32(n) % 4 == 2) for (n,) in ids]
    )
    labels = dict(read_stored_rows(larger_tables, "labels", "doc_id", "toxic"))
    eval_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in eval_rows
                if labels[row.doc_id] == label
            )
            >= 0.9
        )


def test_language_id_accuracy_on_held_out_documents(spark, sample_tables):
    predictions = jobs.document_languages(spark, sample_tables).collect()
    labels = dict(read_stored_rows(sample_tables, "documents", "doc_id", "lang"))
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(n, doc_id_crc32(n) % 3 == 1) for n in labels],
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out)
        >= 0.97
    )
    assert mean(row.rejected for row in predictions) <= 0.01


def test_held_out_labels_and_languages_do_not_leak_into_training(
    spark, sample_tables, tmp_path
):
    for name, column, expression in [
        ("labels", "toxic", "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)"),
        ("documents", "lang", "if(crc32(string(doc_id)) % 3 = 1, 'xx', lang)"),
    ]:
        source_df = jobs.read_corpus(spark, sample_tables, name)
        relabeled_df = source_df.selectExpr(
            f"* EXCEPT ({column})", f"{expression} AS {column}"
        )
        relabeled_df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.toxicity_scores, jobs.document_languages):
        assert_rows_equal(job(spark, tmp_path), job(spark, sample_tables).collect())


def test_chat_formatting_preserves_conversations(spark, sample_tables):
    rows = read_stored_rows(
        sample_tables, "conversations", "conv_id", "turn", "role", "text"
    )
    digests_df = jobs.chat_digests(
        jobs.read_corpus(spark, sample_tables, "conversations")
    )
    assert_rows_equal(digests_df.drop("formatted_chars"), expected_digests(rows))


def test_near_duplicates_match_brute_force(spark, sample_tables, texts):
    clusters = brute_force_clusters(
        list(texts), list(map(plain_fingerprint, texts.values())), 2
    )
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in clusters
    ]
    assert_rows_equal(jobs.near_copies(spark, sample_tables), expected)


def test_similar_embeddings_meet_recall_target(spark, larger_tables):
    rows = read_stored_rows(larger_tables, "embeddings", "vec_id", "embedding")
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    exact = {(row[0], row[2]): row[3] for row in brute_force_knn(rows, query_ids)}
    actual = jobs.similar_embeddings(spark, larger_tables).collect()
    hits = [row for row in actual if exact.get((row.query_id, row.vec_id)) == row.score]
    assert len(actual) == len(exact) and len(hits) >= 0.95 * len(exact)


def test_document_lengths_match_reference_tokenizer(spark, sample_tables, texts):
    counts = map(make_reference_token_counter(jobs.BYTE_VOCABULARY), texts.values())
    expected = [
        (n, len(texts[n].encode()), count, count > 1024)
        for n, count in zip(texts, counts)
    ]
    assert_rows_equal(jobs.document_lengths(spark, sample_tables), expected)


def test_piece_digests_match_sentencepiece_without_shuffle(
    spark, sample_tables, texts, capsys
):
    processor = sentencepiece.SentencePieceProcessor(
        str(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL))
    )
    expected = []
    for doc_id, text in texts.items():
        ids = processor.encode(text, add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4").tobytes(), processor.decode(ids).encode()
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    result_df = jobs.piece_digests(spark, sample_tables)
    assert_rows_equal(result_df, expected)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and re.search(
        r"ReadSchema: struct<doc_id:\w+,text:\w+>", plan
    )


def test_each_pipeline_stage_removes_expected_documents(spark, sample_tables, texts):
    docs_df = jobs.read_corpus(spark, sample_tables, "documents")
    columns, remaining_ids, removed_ids = docs_df.columns, set(texts), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample_tables), name)
        assert docs_df.columns == columns
        removed_ids[name] = remaining_ids - {
            row.doc_id for row in docs_df.select("doc_id").collect()
        }
        if name == "near_dedup":
            clusters = brute_force_clusters(
                list(remaining_ids),
                [plain_fingerprint(texts[n]) for n in remaining_ids],
                2,
            )
            assert removed_ids[name] == {
                doc_id for doc_id, _, cluster_id in clusters if doc_id != cluster_id
            }
        if name == "decontamination":
            report = run_duckdb_query(jobs_sql.CONTAMINATION_REPORT, sample_tables)
            assert removed_ids[name] == remaining_ids & {
                row[0] for row in report if row[-1]
            }
        remaining_ids -= removed_ids[name]
    labels = read_stored_rows(sample_tables, "labels", "doc_id", "toxic")
    assert mean((n in removed_ids["toxicity"]) == toxic for n, toxic in labels) >= 0.99
    assert len(removed_ids["language_id"]) <= 0.01 * len(texts)

    encoded_df = corpus_pipeline.run(spark, sample_tables).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows_equal(
        encoded_df,
        [(n, hashlib.sha256(texts[n].encode()).hexdigest()) for n in remaining_ids],
    )


@pytest.mark.parametrize(
    ("rows", "kept"), [(make_edge_case_documents("kaki tona"), {-6, -5}), ([], set())]
)
def test_pipeline_stages_handle_edge_cases_and_empty_input(
    spark, sample_tables, rows, kept
):
    labels = read_stored_rows(sample_tables, "labels", "doc_id", "toxic")
    non_toxic_rows = [(n, f"kaki{n} moto") for n, toxic in labels if not toxic]
    docs_df = make_documents_df(
        spark, [(*row, "ka") for row in rows + non_toxic_rows[: len(rows)]]
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_tables), name)
    remaining_ids = {row.doc_id for row in docs_df.select("doc_id").collect()}
    assert kept <= remaining_ids and not remaining_ids & {-1, -2, -3, None}
