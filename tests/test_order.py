"""Reports presented in an order return their rows in that order."""

from __future__ import annotations

import pytest

from quarry.plans import actors, apps, library, names, sales


def _asc(v):
    """Ascending with NULLs last."""
    return (v is None, v if v is not None else 0)


def _desc(v):
    """Descending with NULLs last (for numbers)."""
    return (v is None, -v if v is not None else 0)


CASES = [
    (sales.seller_commissions_from_tables, lambda r: (_desc(r.commission), r.seller_id)),
    (sales.state_average_spend_from_tables, lambda r: (_desc(r.avg_spend), _asc(r.state))),
    (sales.sales_soft_deleted_from_tables, lambda r: r.sale_id),
    (sales.state_product_average_quantity_from_tables, lambda r: (_asc(r.state), _asc(r.product_name))),
    (sales.sales_channel_share_from_tables, lambda r: (_desc(r.revenue), r.channel)),
    (library.author_book_counts_from_tables, lambda r: (_asc(r.author_name), r.author_id)),
    (library.authors_without_books_from_tables, lambda r: (_asc(r.author_name), r.author_id)),
    (library.authors_outside_states_from_tables, lambda r: _asc(r.author_name)),
    (apps.apps_category_mean_reviews_from_tables, lambda r: (_desc(r.mean_reviews), _asc(r.category))),
    (apps.apps_content_rating_counts_from_tables, lambda r: (_desc(r.n), r.content_rating)),
    (apps.apps_category_share_from_tables, lambda r: (_desc(r.n), _asc(r.category))),
    (actors.top_movie_frequencies_from_tables, lambda r: (_desc(r.n), (r.top_movie is not None, r.top_movie or ""))),
    (actors.actors_by_total_gross_from_tables, lambda r: (_desc(r.total_gross), r.actor)),
    (names.names_by_year_sex_from_tables, lambda r: (_asc(r.birth_year), _asc(r.sex))),
    (names.names_latest_first_from_tables, lambda r: (_desc(r.birth_year), _asc(r.given_name), _asc(r.sex),
                                                      _asc(r.total))),
]


@pytest.mark.parametrize("query,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_presented_order(spark, odd, query, key):
    rows = query(spark, odd).collect()
    assert len(rows) > 0
    keys = [key(r) for r in rows]
    assert keys == sorted(keys)
