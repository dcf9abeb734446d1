"""Properties: results do not depend on partitioning, de-duplication is idempotent, shares add up."""

from __future__ import annotations

import pytest

from quarry.plans import apps, library, media, names, sales
from quarry.sources.tables import read_table
from tests.oracle import normalized

CASES = [
    ("sale_records", lambda t: sales.sales_current_version(t)),
    ("sale_records", lambda t: sales.state_average_spend(t)),
    ("app_listings", lambda t: apps.apps_top_reviews(apps.apps_clean(t))),
    ("app_listings", lambda t: apps.apps_category_share(apps.apps_clean(t))),
    ("app_listings", lambda t: apps.sample_rows(t)),
    ("books", lambda t: library.books_published_after(t)),
    ("name_counts", lambda t: names.names_top_by_sex(t)),
    ("api_titles", lambda t: media.api_titles_latest(t)),
    ("api_titles", lambda t: media.movie_records(t)),
]


@pytest.mark.parametrize("table,query", CASES, ids=[f"{t}-{i}" for i, (t, _) in enumerate(CASES)])
def test_result_does_not_depend_on_partitioning(spark, odd, table, query):
    base = read_table(spark, odd, table)
    results = [normalized(query(base.repartition(n)).collect()) for n in (1, 5)]
    assert results[0] == results[1] == normalized(query(base).collect())


def test_exact_dedupe_is_idempotent(spark, odd):
    once = sales.sales_exact_dedupe(read_table(spark, odd, "sale_records"))
    assert normalized(sales.sales_exact_dedupe(once).collect()) == normalized(once.collect())


def test_newest_version_is_idempotent(spark, odd):
    once = sales.sales_current_version(read_table(spark, odd, "sale_records"))
    assert normalized(sales.sales_current_version(once.unionByName(once)).collect()) == normalized(once.collect())


def test_category_shares_add_to_100(spark, odd):
    rows = apps.apps_category_share(apps.apps_clean(read_table(spark, odd, "app_listings"))).collect()
    assert abs(sum(r.share for r in rows) - 100.0) < 1e-9
