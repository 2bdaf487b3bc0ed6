import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    table,
    with_conflicting_columns,
)


@pytest.fixture
def odd(spark):
    """Edge cases: nulls in every column, empty and very long texts, duplicate ids and rows, and column conflicts."""
    return with_conflicting_columns(table(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA))


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS_SCHEMA)
