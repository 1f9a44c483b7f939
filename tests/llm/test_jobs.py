"""End-to-end tests of the jobs and the pipeline against SQL and the other tests' reference implementations."""

import hashlib
import math
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from forecourt.llm import jobs
from forecourt.llm.scratch import ScratchDirectory
from forecourt.sources.tables import table_path
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows
from tests.llm.test_jaccard import brute_force_components
from tests.llm.test_language_model import KneserNey
from tests.llm.test_licenses import NOTICES, tokenize_license_text
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_packing import count_bins, read_tokenizer_definition
from tests.llm.test_personal_data import reference_matches
from tests.llm.test_quality import reference_metrics
from tests.llm.test_substrings import reference_substring_dedup
from tests.llm.test_vector_search import exact_nearest_neighbours
from tests.support import read_pandas

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    base_rows = jobs.read_documents(spark, small_dir).collect()
    notices = enumerate([*NOTICES, " ".join(NOTICES), "mit license mit_LICENSE"], 8_000)
    boundary_cases = [
        ("a", 23),
        ("a", 20),
        ("b", 103),
        ("b", 87),
        ("word", 49),
        ("term", 50),
    ]
    boundary_rows = enumerate(
        (
            " ".join(f"{prefix}{i}" for i in range(n_words))
            for prefix, n_words in boundary_cases
        ),
        7_000,
    )
    return [
        *map(tuple, base_rows),
        *(
            (*row, None, None, 9)
            for row in (*make_edge_case_rows(), *notices, *boundary_rows)
        ),
    ]


@pytest.fixture(scope="module")
def data_dir(spark, small_dir, rows, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, rows, SCHEMA).write.parquet(table_path(corpus_dir, "documents"))
    spark.read.parquet(table_path(small_dir, "pages")).write.parquet(
        table_path(corpus_dir, "pages")
    )
    return str(corpus_dir)


@pytest.mark.parametrize("job", jobs.get_equivalent_sql())
def test_job_matches_equivalent_sql(spark, data_dir, job):
    result = getattr(jobs, job)(spark, data_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}/*.parquet'"
            )
        expected = connection.sql(jobs.get_equivalent_sql()[job])
        assert (result.columns, to_multiset(result.collect())) == (
            expected.columns,
            to_multiset(expected.fetchall()),
        )


def test_removed_passages_are_reported_by_count_and_digest(spark, data_dir, rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_substring_dedup(
            [row[:2] for row in rows], 50
        )
    ]
    assert to_multiset(
        jobs.repeated_passage_removal(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_personal_data_is_reported_by_kind_and_start_offset(spark, data_dir, rows):
    def summarize(text):
        spans = [":".join(map(str, span)) for span in reference_matches(text or "")]
        counts = (
            sum(span.startswith(kind) for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        return *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    actual = jobs.personal_data_spans(spark, data_dir).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        (row[0], *summarize(row[1])) for row in rows
    )
    assert all(row.spans.count(":") >= 2 * sum(row[1:5]) for row in actual)
    assert 0 < sum(bool(row.spans) for row in actual) < len(rows) / 5


def test_scores_match_trigram_model_fitted_on_training_split(spark, data_dir, rows):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    model = KneserNey([row[1] for row in rows if not is_held_out(row[0])], 3)
    scores = [
        sum(math.log10(model.probability(ngram)) for ngram in model.grams(row[1]))
        for row in rows
    ]
    actual = jobs.language_model_scores(spark, data_dir).collect()
    assert to_multiset((row.doc_id, row.held_out) for row in actual) == to_multiset(
        (row[0], is_held_out(row[0])) for row in rows
    )
    assert sorted(row.score for row in actual) == pytest.approx(sorted(scores))


def test_components_use_four_word_shingles_and_85_percent_jaccard_threshold(
    spark, data_dir, rows
):
    expected = brute_force_components([row[:2] for row in rows], 4, 0.85)
    assert to_multiset(
        jobs.near_duplicate_components(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_short_and_repetitive_documents_are_rejected_by_base_filter(
    spark, data_dir, rows
):
    metrics = [(row[0], *reference_metrics(row[1])[:5]) for row in rows]
    actual = jobs.quality_verdicts(spark, data_dir).collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        (*row, row[1] < 50 or 2 * row[5] > row[1]) for row in metrics
    )
    assert not any(row.kept for row in actual if row.base_failed)


def test_source_mix_is_weighted_by_square_root_of_size(spark, large_dir):
    sizes = read_pandas(large_dir, "documents").groupby("source")["n_chars"].sum()
    actual = dict(
        jobs.balanced_source_mix(spark, large_dir)
        .groupBy("source")
        .sum("n_chars")
        .collect()
    )
    expected = np.sqrt(sizes) / np.sqrt(sizes).sum() * sizes.sum()
    assert (
        sum(abs(actual[source] - size) for source, size in expected.items())
        < 0.1 * sizes.sum()
    )


def test_documents_are_packed_into_sequences_of_2048_tokens(spark, data_dir, rows):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition("byte_bpe_50k.json"))
    expected = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(range(len(token_ids), 0, -2048)[::-1]):
            start = max(0, end - 2048)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    pieces = jobs.packed_sequences(spark, data_dir).collect()
    assert to_multiset(row[:5] for row in pieces) == to_multiset(expected)
    n_sequences = count_bins(
        [(row.sequence_id, row.offset, row.length) for row in pieces], 2048
    )
    assert n_sequences < 1.03 * sum(row.length for row in pieces) / 2048 + 1


def test_plain_license_names_are_counted_regardless_of_context(spark, data_dir, rows):
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }

    def summarize(words):
        matches = [
            (start, label)
            for label, phrase in phrases.items()
            for start in find_positions(phrase, words)
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    def find_positions(phrase, words):
        return [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]

    actual = jobs.license_findings(spark, data_dir).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        (row[0], *summarize(tokenize_license_text(row[1]))) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in actual
    )
    assert "gpl,lgpl-2.1" in {row.labels for row in actual}


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_nearest_embeddings_have_high_recall(request, spark, tables):
    embeddings = read_pandas(request.getfixturevalue(tables), "embeddings").sort_values(
        "vec_id"
    )
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.stack(embeddings["embedding"]).astype(float)
    queries = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[query], ids[neighbour])
        for query in queries
        for neighbour in exact_nearest_neighbours(vectors, query, 20)
    }
    actual = jobs.nearest_embeddings(spark, request.getfixturevalue(tables)).collect()
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.99 * len(
        expected
    )


def test_each_stage_processes_output_of_previous_stage(spark, data_dir):
    tables = [jobs.read_documents(spark, data_dir)]
    with ScratchDirectory(spark) as scratch:
        for _, stage in corpus_pipeline.STAGES:
            tables.append(scratch.table(stage(spark, tables[-1], data_dir)))
        assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
        raw, filtered, cleaned, deduplicated, mixed = (
            table.select("doc_id", "text").collect() for table in tables[:-1]
        )
        pieces = tables[-1].collect()

    assert len(raw) / 2 < len(filtered) < len(raw) and to_multiset(
        filtered
    ) <= to_multiset(raw)
    assert (
        to_multiset(filtered)
        != to_multiset(cleaned)
        == to_multiset(row[:2] for row in reference_line_dedup(filtered, filtered, 10))
    )
    groups = brute_force_components(cleaned, 5, 0.8)
    assert to_multiset(deduplicated) == to_multiset(
        {
            row
            for row, group in zip(cleaned, groups, strict=True)
            if group[0] == group[2]
        }
    )
    assert set(mixed) < set(deduplicated) and max(to_multiset(mixed).values()) > 1
    assert to_multiset((row.doc_id,) for row in pieces if not row.piece) == to_multiset(
        row[:1] for row in mixed
    )
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in pieces)
    n_sequences = count_bins(
        [(row.sequence_id, row.offset, row.length) for row in pieces], 2048
    )
    assert n_sequences < 1.03 * sum(row.length for row in pieces) / 2048 + 1


def test_downstream_stages_handle_null_and_empty_texts(spark):
    blank_rows = [
        (doc_id, (None, "")[doc_id % 2], None, None, 1) for doc_id in range(40)
    ]
    docs = documents(spark, blank_rows, SCHEMA)
    cleaned, deduplicated, mixed, pieces = (
        stage(spark, docs, "unused").collect()
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert (
        to_multiset(row[:2] for row in cleaned)
        == to_multiset(row[:2] for row in deduplicated)
        == to_multiset(row[:2] for row in blank_rows)
    )
    assert mixed and {row[:5] for row in mixed} <= set(blank_rows)
    assert to_multiset((row.doc_id, row.length) for row in pieces) == to_multiset(
        (doc_id, 1) for doc_id in range(40)
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.remove_boilerplate, corpus_pipeline.balance_sources]
)
def test_stages_preserve_input_columns_that_collide_with_output_names(spark, stage):
    extra_columns = ("copy", "shuffle_key", "n_lines", "n_dropped", "passed_2")
    docs = documents(
        spark, [(doc_id, "same", "en", "web", 4) for doc_id in range(20)], SCHEMA
    )
    docs = docs.selectExpr("*", *(f"'{name}' AS {name}" for name in extra_columns))
    result = stage(spark, docs, "unused")
    assert result.dtypes == docs.dtypes
    assert set(to_multiset(result.select(*extra_columns).collect())) == {extra_columns}


def test_pipeline_handles_empty_corpus_and_cleans_up_tables(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(table_path(tmp_path, "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert not spark.catalog.listTables()
