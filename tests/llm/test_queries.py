"""Tests for the built-in queries, run against the sample tables."""

import pytest

from tests.support import assert_rows_equal, physical_plan, run_sql
from wickline.llm import queries, queries_sql
from wickline.llm.__main__ import main

SQL_BY_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.phrase_collocations: queries_sql.PHRASE_COLLOCATIONS,
    queries.source_divergence: queries_sql.SOURCE_DIVERGENCE,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_rows_equal(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.quality_verdicts, queries.benchmark_contamination],
)
def test_query_plan_has_no_python_udfs_or_cross_joins(spark, tiny_dir, query):
    plan = physical_plan(query(spark, tiny_dir))
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.page_texts,
        queries.token_round_trip,
    ],
)
def test_query_plan_has_no_shuffle(spark, tiny_dir, query):
    assert "Exchange" not in physical_plan(query(spark, tiny_dir))


def test_repeated_passages_shuffles_texts_once(spark, tiny_dir):
    result_df = queries.repeated_passages(spark, tiny_dir)
    result_df.collect()
    plan = physical_plan(result_df).partition("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 1
    assert plan.count("FileScan") == 1
    assert "hashpartitioning" not in plan


def test_cli_saves_result_and_reports_missing_table(spark, tiny_dir, tmp_path, capsys):
    main(["page_texts", tiny_dir, "--save", f"{tmp_path}/texts"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/texts"), queries.page_texts(spark, tiny_dir)
    )
    with pytest.raises(SystemExit):
        main(["page_texts", str(tmp_path)])
    assert "No pages table" in capsys.readouterr().err
