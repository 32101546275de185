"""Every query that SQL can state is checked against DuckDB at sf0.01."""

import pytest

from hemline.plans import (catalog_sql, customers,
                           
                            sales_sql)
from tests.compare import compare, duck

BRAND_CASES = [
    ("extract_brands", catalog_sql.EXTRACT_BRANDS_SQL),
    ("brand_parent_rollup", sales_sql.BRAND_PARENT_ROLLUP_SQL),
    ("brand_short_name", catalog_sql.BRAND_SHORT_NAME_SQL),
    ("normalize_brands", catalog_sql.NORMALIZE_BRANDS_SQL),
    ("brand_collisions", catalog_sql.BRAND_COLLISIONS_SQL),
]


@pytest.mark.parametrize("name,sql", BRAND_CASES, ids=[n for n, _ in BRAND_CASES])
def test_brand_queries_match_reference_sql(spark, sf001, name, sql):
    from hemline.plans import brands

    problems = compare(getattr(brands, name)(spark, sf001), duck(sf001), sql)
    assert not problems, "\n".join(problems)
