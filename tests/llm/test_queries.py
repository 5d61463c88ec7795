"""Tests for the corpus queries, run with production settings on the sample tables."""

import hashlib
import html
import pickle
import re
import subprocess
import sys
import zlib
from collections import Counter
from statistics import mean

import duckdb
import numpy as np
import pytest
from pyspark.serializers import CloudPickleSerializer

from tests.compare import assert_same_rows
from wardlight.llm import queries, queries_sql
from wardlight.llm.queries_sql import EXACT_DUPLICATES
from wardlight.session import run_concurrently

LEADING_COLUMNS = {
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.document_licenses: "doc_id bigint, license string, category string, start int, end int",
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.near_duplicates: "doc_id bigint, class_id bigint, class_size bigint, kept boolean",
    queries.nearest_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.archived_pages: (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    ),
    queries.exact_duplicates: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.document_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.training_batches: "doc_id bigint, copy int, piece int, token_start bigint, n_tokens int, bucket int",
    queries.benchmark_contamination: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    queries.embedding_clusters: (
        "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    ),
    queries.infilling_examples: (
        "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string, "
        "restored_sha256 string"
    ),
}


@pytest.fixture(scope="module")
def sent() -> list[bytes]:
    """Collect the pickled closures sent to executors while the `frames` fixture is built."""
    return []


@pytest.fixture(scope="module")
def frames(spark, sample_dir, sent):
    def recording_dumps(serializer, obj, dumps=CloudPickleSerializer.dumps) -> bytes:
        sent.append(payload := dumps(serializer, obj))
        return payload

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", recording_dumps)
        dfs = run_concurrently(
            spark,
            [lambda query=query: query(spark, sample_dir) for query in LEADING_COLUMNS],
        )
    return dict(zip(LEADING_COLUMNS, dfs))


@pytest.fixture(scope="module")
def sql(sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "embeddings", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    return lambda statement: connection.execute(statement).fetchall()


def test_closures_unpickle_without_wardlight_installed(frames, sent):
    script = "import pickle, sys; sys.modules['wardlight'] = None; list(map(pickle.loads, pickle.load(sys.stdin.buffer)))"
    assert len(sent) > len(frames)
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickle.dumps(sent),
        check=True,
        timeout=120,
    )


def test_output_schemas_start_with_expected_columns(frames):
    for query, columns in LEADING_COLUMNS.items():
        assert ", ".join(map(" ".join, frames[query].dtypes)).startswith(columns)


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.embedding_clusters,
        queries.infilling_examples,
    ],
)
def test_exact_queries_match_reference_sql(frames, sql, query):
    assert_same_rows(frames[query], sql(getattr(queries_sql, query.__name__.upper())))


def test_language_accuracy_on_holdout(frames, sql):
    labels = dict(sql("SELECT doc_id, lang FROM documents"))
    rows = frames[queries.document_languages].collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out) > 0.98
    )


def test_toxicity_recall_and_specificity_on_holdout(frames, sql):
    labels = dict(sql("SELECT doc_id, toxic FROM labels"))
    rows = frames[queries.document_toxicity].collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] > 3 * confusion[1, 0] and confusion[0, 0] > 20 * confusion[0, 1]
    )


def test_detects_every_license_notice(frames, sql):
    notices_expr = "unnest(regexp_extract_all(text, '(?i)licensed under|released under|all rights reserved'))"
    expected = sql(f"SELECT doc_id FROM (SELECT doc_id, {notices_expr} FROM documents)")
    assert_same_rows(
        frames[queries.document_licenses]
        .filter("license IS NOT NULL")
        .select("doc_id"),
        expected,
    )


def test_page_texts_match_article_content(frames, sql):
    expected = []
    for page_id, url, page_html in sql("FROM pages"):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(frames[queries.page_texts], expected)


def test_archived_payload_sizes_and_digests_match_source(frames, sql):
    payloads = sql("SELECT page_id, encode(html) FROM pages")
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        for page_id, payload in payloads
    ]
    assert_same_rows(
        [row[:3] for row in frames[queries.archived_pages].collect()], expected
    )


def test_exact_duplicates_match_sql_and_share_near_duplicate_class(frames, sql):
    assert_same_rows(frames[queries.exact_duplicates], sql(EXACT_DUPLICATES))
    class_by_doc = {
        row.doc_id: row.class_id for row in frames[queries.near_duplicates].collect()
    }
    assert all(
        class_by_doc[row[0]] == class_by_doc[row[1]] for row in sql(EXACT_DUPLICATES)
    )


def test_nearest_neighbour_recall(frames, sql):
    ids, vectors = map(np.array, zip(*sql("SELECT vec_id, embedding FROM embeddings")))
    scores = vectors @ vectors.T - 9 * np.eye(len(ids))
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(ids, scores)
        if query_id % 20 == 0
        for vec_id in ids[np.argsort(-row)[:20]]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in frames[queries.nearest_neighbours].collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_source_mix_upsamples_corpus_by_half(frames):
    rows = frames[queries.source_mix].collect()
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), rel=1e-4
    )
    assert all(row.taken <= 2 * row.size for row in rows)


def test_batches_cover_all_documents_with_low_padding(frames, sql):
    rows = frames[queries.training_batches].collect()
    assert {row[:1] for row in rows} == set(sql("SELECT doc_id FROM documents"))
    assert sum(row.n_tokens for row in rows) > 0.9 * sum(
        row.padded_length for row in rows
    )
