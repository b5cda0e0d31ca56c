from collections import Counter

import duckdb
import pytest

from tallyfleet.llm import queries, statements
from tests.llm.corpora import EDGE_CASE_ROWS, documents

SQL_STATEMENTS = {
    "exact_copies": statements.EXACT_DUPLICATES_SQL,
    "near_copies": statements.NEAR_DUPLICATES_SQL,
    "repeated_passages": statements.REPEATED_PASSAGES_SQL,
}


@pytest.fixture(scope="module")
def corpus(spark, snapshot, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = spark.read.parquet(f"{snapshot}/documents.parquet")
    edge_cases_df = documents(spark, list(dict(EDGE_CASE_ROWS).items()))
    edge_cases_df.unionByName(docs_df, allowMissingColumns=True).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    return str(corpus_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, corpus, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = conn.sql(SQL_STATEMENTS[name])
        result_df = getattr(queries, name)(spark, corpus)
        assert result_df.columns == expected.columns
        assert Counter(map(tuple, result_df.collect())) == Counter(expected.fetchall())
