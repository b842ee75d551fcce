import pytest

from freguesia.llm import queries, queries_sql
from tests.support import assert_same_rows, connect


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.language_model_scores, queries_sql.LANGUAGE_MODEL_SCORES),
        (queries.embedding_neighbours, queries_sql.EMBEDDING_NEIGHBOURS),
        (queries.near_copy_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["language_model_scores", "embedding_neighbours", "near_copy_groups"],
)
def test_query_matches_reference_sql(spark, medium, query, statement):
    db = connect(medium, ["documents", "embeddings"])
    result = query(spark, medium)
    expected = db.sql(statement)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
