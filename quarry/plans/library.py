"""Book-publishing reports: books, authors, publishers and their addresses.

``books`` may list one book several times: exact repeated rows, and later
editions under the same ``book_id``. Reports say whether they count rows or
distinct books. Author and publisher ids in ``books`` may be NULL or unknown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import best_row_per_key, scalar, top_k
from quarry.sources.tables import read_table

# States whose publishers do not qualify an author (compared exactly).
EXCLUDED_STATES = ("RIO GRANDE DO SUL", "SANTA CATARINA", "PARANÁ")


def books_published_after(books: DataFrame, cutoff: str = "2014-12-31") -> DataFrame:
    """Books published strictly after ``cutoff``, one row per book: its highest edition."""
    recent = books.filter(F.col("published_on") > F.lit(cutoff).cast("date"))
    return best_row_per_key(recent, ["book_id"], [F.col("edition").desc()]) \
        .select("book_id", "title", "author_id", "publisher_id", "published_on", "price", "edition")


BOOKS_PUBLISHED_AFTER_SQL = """
SELECT DISTINCT b.book_id, b.title, b.author_id, b.publisher_id, b.published_on, b.price, b.edition
FROM books b
JOIN (SELECT book_id, max(edition) AS edition FROM books WHERE published_on > DATE '2014-12-31'
      GROUP BY book_id) m USING (book_id, edition)
WHERE b.published_on > DATE '2014-12-31'
"""


def books_most_expensive(books: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-priced distinct book rows; ties to smaller book_id, then edition."""
    rows = books.filter(F.col("price").isNotNull()).select("book_id", "edition", "title", "price").distinct()
    return top_k(rows, [F.col("price").desc(), F.col("book_id").asc(), F.col("edition").asc()], k)


BOOKS_MOST_EXPENSIVE_SQL = """
SELECT DISTINCT book_id, edition, title, price FROM books WHERE price IS NOT NULL
ORDER BY price DESC, book_id, edition LIMIT 10
"""


def _distinct_books_per(books: DataFrame, key: str, name: str = "n_books") -> DataFrame:
    """Distinct book ids per key; planned as a partial distinct on (key, book_id), then a count."""
    return books.filter(F.col(key).isNotNull()).groupBy(key).agg(F.countDistinct("book_id").alias(name))


def publishers_most_books(books: DataFrame, publishers: DataFrame, addresses: DataFrame, k: int = 5) -> DataFrame:
    """The k publishers with the most distinct books, with their address's state and city.

    Only publishers whose address exists take part; ties go to the smaller id.
    """
    counts = _distinct_books_per(books, "publisher_id")
    located = publishers.join(addresses.select("address_id", "state", "city"), "address_id")
    ranked = located.join(counts, "publisher_id", "left").withColumn("n_books", F.coalesce("n_books", F.lit(0)))
    return top_k(ranked, [F.col("n_books").desc(), F.col("publisher_id").asc()], k) \
        .select("publisher_id", "publisher_name", "n_books", "state", "city")


PUBLISHERS_MOST_BOOKS_SQL = """
SELECT p.publisher_id, p.publisher_name, coalesce(c.n, 0) AS n_books, a.state, a.city
FROM publishers p JOIN addresses a USING (address_id)
LEFT JOIN (SELECT publisher_id, count(DISTINCT book_id) AS n FROM books GROUP BY publisher_id) c
  USING (publisher_id)
ORDER BY n_books DESC, p.publisher_id LIMIT 5
"""


def author_book_counts(authors: DataFrame, books: DataFrame) -> DataFrame:
    """Distinct books of every author, zero included, sorted by name then id."""
    counts = _distinct_books_per(books, "author_id")
    return authors.select("author_id", "author_name", "born_on").join(counts, "author_id", "left") \
        .withColumn("n_books", F.coalesce("n_books", F.lit(0))) \
        .orderBy(F.col("author_name").asc_nulls_last(), F.col("author_id").asc())


AUTHOR_BOOK_COUNTS_SQL = """
SELECT a.author_id, a.author_name, a.born_on, coalesce(c.n, 0) AS n_books
FROM authors a LEFT JOIN (SELECT author_id, count(DISTINCT book_id) AS n FROM books GROUP BY author_id) c
  USING (author_id)
ORDER BY a.author_name, a.author_id
"""


def authors_outside_states(authors: DataFrame, books: DataFrame, publishers: DataFrame, addresses: DataFrame,
                           states: Sequence[str] = EXCLUDED_STATES) -> DataFrame:
    """Sorted distinct names of authors with a book from a publisher whose address has a
    non-null state outside ``states``. An author with books both in and out qualifies.

    Written as a chain of semi-joins from the small side outwards, so no
    join multiplies rows before the final distinct.
    """
    outside = addresses.filter(F.col("state").isNotNull() & ~F.col("state").isin(list(states))) \
        .select("address_id")
    pubs = publishers.join(outside, "address_id", "left_semi").select("publisher_id")
    author_ids = books.join(pubs, "publisher_id", "left_semi").select("author_id")
    return authors.join(author_ids, "author_id", "left_semi").select("author_name").distinct() \
        .orderBy(F.col("author_name").asc_nulls_last())


AUTHORS_OUTSIDE_STATES_SQL = """
SELECT DISTINCT au.author_name
FROM authors au JOIN books b USING (author_id) JOIN publishers p USING (publisher_id)
JOIN addresses ad USING (address_id)
WHERE ad.state IS NOT NULL AND ad.state NOT IN ('RIO GRANDE DO SUL', 'SANTA CATARINA', 'PARANÁ')
ORDER BY au.author_name
"""


def authors_most_published(authors: DataFrame, books: DataFrame) -> DataFrame:
    """Authors whose book-row count equals the largest count over all non-null author
    ids (unknown ids included); every tie is kept."""
    counts = books.filter(F.col("author_id").isNotNull()).groupBy("author_id") \
        .agg(F.count(F.lit(1)).alias("n_books"))
    top = scalar(counts, F.max("n_books"))
    return authors.join(counts.filter(F.col("n_books") == top), "author_id") \
        .select("author_id", "author_name", "n_books")


AUTHORS_MOST_PUBLISHED_SQL = """
WITH c AS (SELECT author_id, count(*) AS n_books FROM books WHERE author_id IS NOT NULL GROUP BY author_id)
SELECT a.author_id, a.author_name, c.n_books
FROM authors a JOIN c USING (author_id)
WHERE c.n_books = (SELECT max(n_books) FROM c)
"""


def authors_without_books(authors: DataFrame, books: DataFrame) -> DataFrame:
    """Authors named by no book row, sorted by name then id (an anti-join)."""
    return authors.join(books.select("author_id"), "author_id", "left_anti") \
        .select("author_id", "author_name") \
        .orderBy(F.col("author_name").asc_nulls_last(), F.col("author_id").asc())


AUTHORS_WITHOUT_BOOKS_SQL = """
SELECT author_id, author_name FROM authors a
WHERE NOT EXISTS (SELECT 1 FROM books b WHERE b.author_id = a.author_id)
ORDER BY author_name, author_id
"""


def author_publication_span(authors: DataFrame, books: DataFrame) -> DataFrame:
    """Per author with at least one book: first and latest publication dates, distinct
    books and editions, and the span in years. Books are reduced per author before the
    join with authors, so a prolific author is combined on the map side."""
    per_author = books.filter(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        F.min("published_on").alias("first_published"), F.max("published_on").alias("latest_published"),
        F.countDistinct("book_id").alias("n_books"),
        F.countDistinct("book_id", "edition").alias("n_editions"))
    return authors.select("author_id", "author_name").join(per_author, "author_id").withColumn(
        "span_years", (F.year("latest_published") - F.year("first_published")).cast("int"))


AUTHOR_PUBLICATION_SPAN_SQL = """
SELECT a.author_id, a.author_name, min(b.published_on) AS first_published, max(b.published_on) AS latest_published,
       count(DISTINCT b.book_id) AS n_books, count(DISTINCT (b.book_id, b.edition)) AS n_editions,
       CAST(year(max(b.published_on)) - year(min(b.published_on)) AS INTEGER) AS span_years
FROM authors a JOIN books b USING (author_id)
GROUP BY a.author_id, a.author_name
"""


def books_published_after_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return books_published_after(read_table(spark, folder, "books"))


def books_most_expensive_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return books_most_expensive(read_table(spark, folder, "books"))


def publishers_most_books_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return publishers_most_books(read_table(spark, folder, "books"), read_table(spark, folder, "publishers"),
                                 read_table(spark, folder, "addresses"))


def author_book_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return author_book_counts(read_table(spark, folder, "authors"), read_table(spark, folder, "books"))


def authors_outside_states_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return authors_outside_states(read_table(spark, folder, "authors"), read_table(spark, folder, "books"),
                                  read_table(spark, folder, "publishers"), read_table(spark, folder, "addresses"))


def authors_most_published_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return authors_most_published(read_table(spark, folder, "authors"), read_table(spark, folder, "books"))


def authors_without_books_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return authors_without_books(read_table(spark, folder, "authors"), read_table(spark, folder, "books"))


DISTINCT_BOOKS_SQL = "SELECT DISTINCT * FROM books"


def author_publication_span_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return author_publication_span(read_table(spark, folder, "authors"), read_table(spark, folder, "books"))


def publisher_catalog_value(books: DataFrame, publishers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Number of books and listed price of their latest editions per publisher state.

    Every book counts once; those without a known state form a row of their own.
    """
    latest = books.groupBy("book_id").agg(F.max_by(F.struct("publisher_id", "price"), "edition").alias("book")) \
        .select("book.*")
    states = publishers.select("publisher_id", "address_id").join(addresses.select("address_id", "state"), "address_id") \
        .select("publisher_id", "state")
    return latest.join(states, "publisher_id", "left").groupBy("state").agg(
        F.count(F.lit(1)).alias("n_books"), F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(38,2)").alias("catalog_value"))


PUBLISHER_CATALOG_VALUE_SQL = """
SELECT a.state, count(*) AS n_books, CAST(coalesce(sum(b.price), 0) AS DECIMAL(38,2)) AS catalog_value
FROM (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY edition DESC) AS rn FROM books) b
LEFT JOIN publishers p ON b.publisher_id = p.publisher_id
LEFT JOIN addresses a ON p.address_id = a.address_id
WHERE b.rn = 1 GROUP BY a.state
"""


def publisher_catalog_value_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return publisher_catalog_value(*[read_table(spark, folder, t) for t in ("books", "publishers", "addresses")])
