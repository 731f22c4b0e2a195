"""Compare each query that has a reference SQL definition against it on sample, messy and empty datasets."""

import pytest

from ordermill.definitions import list_definition_names
from ordermill.registry import discover_queries
from ordermill.schemas import MART_SCHEMAS
from ordermill.session import run_concurrently
from tests.compare import assert_matches_reference

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in list_definition_names()
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, sample_shop, messy_shop, empty_shop, name):
    def check_query(source_dir):
        result_df = QUERIES[name](spark, source_dir)
        assert_matches_reference(result_df, name, source_dir)
        assert (
            name not in MART_SCHEMAS
            or result_df.schema.toNullable() == MART_SCHEMAS[name]
        )

    run_concurrently(spark, check_query, [sample_shop, messy_shop, empty_shop])
