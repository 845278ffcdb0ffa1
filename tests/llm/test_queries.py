"""Test the queries and the corpus pipeline on sample tables and empty tables."""

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ringlake.llm import expected_sql, queries
from ringlake.llm.corpus import read_corpus_table
from ringlake.llm.tasks import store
from tests.llm.samples import create_corpus_df, generate_edge_case_rows
from tests.support.background import started_ahead
from tests.support.frames import assert_same_rows, collect_sorted_tuples, values

_TABLES = ("documents", "embeddings", "labels")
_QUERIES = (
    queries.exact_top_k,
    queries.suffix_array_dedup,
    queries.simhash_near_dedup,
    queries.exact_dedup,
    queries.best_fit_packing,
    queries.substring_dedup,
    queries.token_id_files,
    queries.license_scan,
    queries.toxicity_scores,
    queries.bpe_round_trip,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def runs_on_empty_tables(request, spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_documents")
    for name in _TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    with started_ahead(
        request, "job", lambda job: job(spark.newSession(), str(data_dir)).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", _QUERIES)
def test_empty_tables_produce_no_rows(runs_on_empty_tables, job):
    assert runs_on_empty_tables[job].result() == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.exact_top_k, expected_sql.EXACT_TOP_K, id="top k"),
        pytest.param(queries.exact_dedup, expected_sql.EXACT_DEDUP, id="exact"),
        pytest.param(
            queries.substring_dedup, expected_sql.SUBSTRING_DEDUP, id="substrings"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in _TABLES:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, sample_dir).toArrow(), connection.sql(sql).to_arrow_table()
        )


def test_toxicity_model_meets_f1_threshold_on_held_out_documents(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    outcomes = collect_sorted_tuples(
        scores_df.join(read_corpus_table(spark, sample_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    true_positives = outcomes.count((1, 1))
    misclassified = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + misclassified) >= 0.8


def test_each_pipeline_stage_takes_effect(spark, sample_dir):
    edge_cases_df = create_corpus_df(spark, generate_edge_case_rows()).selectExpr(
        "doc_id % 5000 + 10000 AS doc_id", "* EXCEPT (doc_id)"
    )
    docs_df = read_corpus_table(spark, sample_dir).unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = store(stage(spark, docs_df, sample_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        chars_before, chars_after = (
            df.selectExpr("sum(length(text))").first()[0]
            for df in (docs_df, filtered_df)
        )
        assert 0.75 * chars_before < chars_after < chars_before, name
        docs_df = filtered_df
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
    assert values(
        packing_stage(spark, docs_df, sample_dir).filter("piece = 0"), "doc_id"
    ) == values(docs_df, "doc_id")
