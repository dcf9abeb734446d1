"""Media, catalog, star-schema, analysis, actor and name reports against DuckDB SQL."""

from __future__ import annotations

import pytest

from quarry.plans import actors, analysis, catalog, media, names, star
from tests.oracle import assert_matches_sql, duckdb_rows

CASES = [
    (media.api_titles_latest_from_tables, media.API_TITLES_LATEST_SQL),
    (media.movie_records_from_tables, media.MOVIE_RECORDS_SQL),
    (media.series_records_from_tables, media.SERIES_RECORDS_SQL),
    (media.word_count_from_tables, media.WORD_COUNT_SQL),
    (catalog.trusted_movies_from_tables, catalog.TRUSTED_MOVIES_SQL),
    (catalog.trusted_series_from_tables, catalog.TRUSTED_SERIES_SQL),
    (catalog.catalog_genre_frequencies_from_tables, catalog.CATALOG_GENRE_FREQUENCIES_SQL),
    (catalog.api_catalog_title_match_from_tables, catalog.API_CATALOG_TITLE_MATCH_SQL),
    (catalog.catalog_runtime_by_genre_from_tables, catalog.CATALOG_RUNTIME_BY_GENRE_SQL),
    (analysis.franchise_profit_ranking_from_tables, analysis.FRANCHISE_PROFIT_RANKING_SQL),
    (star.star_movie_runtime_from_tables, star.STAR_MOVIE_RUNTIME_SQL),
    (star.star_shows_conformed_from_tables, star.STAR_SHOWS_CONFORMED_SQL),
    (star.star_dim_show_from_tables, star.STAR_DIM_SHOW_SQL),
    (star.star_dim_actor_from_tables, star.STAR_DIM_ACTOR_SQL),
    (star.star_fact_ratings_from_tables, star.STAR_FACT_RATINGS_SQL),
    (star.star_shows_unique_from_tables, star.STAR_SHOWS_UNIQUE_SQL),
    (analysis.media_long_movie_count_from_tables, analysis.MEDIA_LONG_MOVIE_COUNT_SQL),
    (analysis.media_longest_movies_from_tables, analysis.MEDIA_LONGEST_MOVIES_SQL),
    (analysis.media_peak_series_year_from_tables, analysis.MEDIA_PEAK_SERIES_YEAR_SQL),
    (analysis.media_releases_vs_audience_from_tables, analysis.MEDIA_RELEASES_VS_AUDIENCE_SQL),
    (analysis.franchise_budget_revenue_from_tables, analysis.FRANCHISE_BUDGET_REVENUE_SQL),
    (analysis.franchise_inflation_adjusted_from_tables, analysis.FRANCHISE_INFLATION_ADJUSTED_SQL),
    (analysis.franchise_audience_share_from_tables, analysis.FRANCHISE_AUDIENCE_SHARE_SQL),
    (analysis.franchise_ratings_from_tables, analysis.FRANCHISE_RATINGS_SQL),
    (analysis.runtime_rating_regression_from_tables, analysis.RUNTIME_RATING_REGRESSION_SQL),
    (actors.actor_most_movies_from_tables, actors.ACTOR_MOST_MOVIES_SQL),
    (actors.top_movie_mean_gross_from_tables, actors.TOP_MOVIE_MEAN_GROSS_SQL),
    (actors.actor_best_average_from_tables, actors.ACTOR_BEST_AVERAGE_SQL),
    (actors.top_movie_frequencies_from_tables, actors.TOP_MOVIE_FREQUENCIES_SQL),
    (actors.actors_by_total_gross_from_tables, actors.ACTORS_BY_TOTAL_GROSS_SQL),
    (names.names_profile_from_tables, names.NAMES_PROFILE_SQL),
    (names.names_by_year_sex_from_tables, names.NAMES_BY_YEAR_SEX_SQL),
    (names.names_latest_first_from_tables, names.NAMES_LATEST_FIRST_SQL),
    (names.names_top_by_sex_from_tables, names.NAMES_TOP_BY_SEX_SQL),
    (names.names_earliest_rows_from_tables, names.NAMES_EARLIEST_ROWS_SQL),
    (names.names_total_registrations_from_tables, names.NAMES_TOTAL_REGISTRATIONS_SQL),
    (names.name_popularity_trend_from_tables, names.NAME_POPULARITY_TREND_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder_name, query, sql):
    folder = f"{data_root}/{folder_name}"
    assert_matches_sql(query(spark, folder), folder, sql) >= 0


def test_artist_components_match_union_find_on_tables(spark, odd):
    from tests.test_operators import _brute_components
    edges = duckdb_rows(odd, "SELECT artist_name, title_ref FROM title_catalog WHERE artist_name IS NOT NULL")
    got = {r.artist_name: (r.component, r.component_size)
           for r in catalog.artist_collaboration_components_from_tables(spark, odd).collect()}
    assert got == _brute_components(edges)


def test_rating_model_holds_out_rows_and_beats_nothing_worse_than_mean(spark, sf001):
    from quarry.plans import apps
    row = apps.app_rating_model_from_tables(spark, sf001).first()
    rated = apps.apps_clean_from_tables(spark, sf001).filter("rating IS NOT NULL").count()
    assert row.n_train + row.n_test == rated and row.n_test > 0
    assert row.rmse <= 1.03 * row.baseline_rmse
