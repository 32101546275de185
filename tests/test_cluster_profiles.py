"""Product clusters with planted groups; all descriptions are made up for the tests."""

import pytest

from hemline.plans import cluster_profiles
from hemline.session import warehouse_path
from hemline.sources.tables import current_path
from tests.tiny import catalog_row, write

TEXTS = ["soft wool winter jumper", "leather ankle boots", "linen holiday shirt", "silk evening gown",
         "rain proof parka", "denim skinny jeans", "canvas tennis trainers", "striped beach towel",
         "gold hoop earrings", "woven straw hat"]


@pytest.mark.parametrize("groups", [2, 5, 10])
def test_planted_groups_are_found_and_named(spark, groups):
    rows = [catalog_row(i, f"s{i}", description=TEXTS[i % groups]) for i in range(1, 8 * groups + 1)]
    folder = write(spark, catalog_scrape=rows)
    got = cluster_profiles.cluster_profiles(spark, folder).collect()
    found = {}
    for r in got:
        text = TEXTS[r.product_id % groups]
        found.setdefault(r.cluster_id, set()).add(text)
        assert r.cluster_size == 8 and set(r.telling_words) == set(text.split())
    assert len(got) == len(rows) and len(found) == groups and all(len(t) == 1 for t in found.values())
    tried = spark.read.parquet(current_path(spark, warehouse_path(spark, folder, "cluster_separation"))).collect()
    assert max(tried, key=lambda r: r.silhouette).clusters == groups


def test_products_that_are_all_alike(spark):
    folder = write(spark, catalog_scrape=[catalog_row(i, f"s{i}", description=None) for i in range(1, 4)])
    got = cluster_profiles.cluster_profiles(spark, folder).collect()
    assert [(r.cluster_size, r.telling_words) for r in got] == [(3, [])] * 3
    assert cluster_profiles.cluster_profiles(spark, write(spark)).count() == 0
