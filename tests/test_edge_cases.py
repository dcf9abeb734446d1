"""Edge cases on rows built here: boundaries, ties, quoting and empty input."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from quarry.plans import actors, library

BOOKS = ("book_id bigint, title string, author_id bigint, publisher_id bigint, published_on date, "
         "price decimal(18,2), edition int")
TITLES = ("media_type string, page int, position int, id bigint, title string, name string, release_date string, "
          "first_air_date string, original_language string, overview string, popularity double, "
          "vote_average double, vote_count bigint, runtime bigint, genre_ids array<bigint>, "
          "cast array<struct<name:string,character:string,credit_order:int>>, budget bigint, revenue bigint, "
          "collection struct<id:bigint,name:string>, fetched_at timestamp_ntz")


def test_cutoff_day_is_excluded_and_latest_edition_kept(spark):
    books = spark.createDataFrame([
        (1, "On the day", 1, 1, dt.date(2014, 12, 31), Decimal("1.00"), 1),
        (2, "Next day", 1, 1, dt.date(2015, 1, 1), Decimal("2.00"), 1),
        (2, "Next day, 2nd", 1, 1, dt.date(2016, 1, 1), Decimal("3.00"), 2),
        (2, "Next day, 2nd", 1, 1, dt.date(2016, 1, 1), Decimal("3.00"), 2)], BOOKS)
    rows = library.books_published_after(books).collect()
    assert [(r.book_id, r.edition) for r in rows] == [(2, 2)]


def test_most_published_keeps_every_tie(spark):
    books = spark.createDataFrame([(i, "t", a, 1, dt.date(2000, 1, 1), None, 1)
                                   for i, a in enumerate([1, 1, 2, 2, None, None, None, 3])], BOOKS)
    authors = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "author_id bigint, author_name string")
    rows = library.authors_most_published(authors, books).collect()
    assert sorted((r.author_id, r.n_books) for r in rows) == [(1, 2), (2, 2)]
    only_unknown = spark.createDataFrame([(1, "t", 9, 1, dt.date(2000, 1, 1), None, 1)] * 3
                                         + [(2, "t", 1, 1, dt.date(2000, 1, 1), None, 1)], BOOKS)
    assert library.authors_most_published(authors, only_unknown).count() == 0


def test_quoted_csv_with_cr_line_ends_and_trailing_spaces(spark, scratch):
    path = os.path.join(scratch, "actors")
    os.makedirs(path)
    # Made-up actor lines: a quoted comma, bare CR line ends and spaces after the numbers.
    text = ('actor,total_gross,n_movies,avg_per_movie,top_movie,top_gross\r'
            '"Downey, Robert",3947 ,53,74.50 ,The Avengers,623 \r'
            'Ana Lima,100 ,2,50.00 ,"Film ""X""",60 \r')
    with open(os.path.join(path, "a.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = actors.read_actor_csv(spark, path).collect()
    assert [(r.actor, r.total_gross, r.avg_per_movie, r.top_movie, r.top_gross) for r in rows] == [
        ("Downey, Robert", 3947, Decimal("74.50"), "The Avengers", 623),
        ("Ana Lima", 100, Decimal("50.00"), 'Film "X"', 60)]


def _title(pid, mid, title, revenue, cast, fetched=dt.datetime(2024, 1, 1)):
    return ("movie", pid, 0, mid, title, None, "1985-01-01", None, "en", "o", 1.0, 5.0, 10, 90, [18, 10749],
            [(n, None, i) for i, n in enumerate(cast)], 10, revenue, None, fetched)


def test_actor_reports_on_empty_and_tied_input(spark):
    empty = spark.createDataFrame([_title(1, 1, "No revenue", 0, ["A"])], TITLES)
    table = actors.actor_table(empty)
    assert actors.top_movie_mean_gross(table).first().mean_gross == 0.0
    assert actors.actor_most_movies(table).count() == 0
    assert actors.actor_best_average(table).count() == 0
    tied = spark.createDataFrame([_title(1, 1, "M1", 100, ["Bea", "Ana", None]),
                                  _title(2, 2, "M2", 100, ["Ana", "Bea", "Bea"])], TITLES)
    table = actors.actor_table(tied)
    best = actors.actor_most_movies(table).first()
    assert (best.actor, best.n_movies) == ("Ana", 2)
    rows = {r.actor: r for r in table.collect()}
    assert rows["Ana"].top_movie == "M1" and rows["Bea"].total_gross == 200
    assert rows["Ana"].avg_per_movie == Decimal("100.00")
