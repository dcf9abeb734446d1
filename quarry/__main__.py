"""Command-line entry for the lake jobs: ``python -m quarry <job> [arguments]``.

Each job takes its source, target and run date as arguments, so a scheduler
(spark-submit, a workflow engine) can run it per day. Run ``python -m quarry
--help`` for the list of jobs.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence

from quarry.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    jobs = parser.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, *args: str, run_date: bool = False) -> None:
        sub = jobs.add_parser(name, help=help_text)
        for arg in args:
            sub.add_argument(f"--{arg}", required=True)
        if run_date:
            sub.add_argument("--run-date", default=dt.date.today().isoformat(), help="yyyy-mm-dd (default today)")

    job("land-raw-catalog", "land movies.csv and series.csv in the raw zone", "source", "target", run_date=True)
    job("ingest-movies", "stored API responses to dated JSON batches of movie records", "source", "target",
        run_date=True)
    job("ingest-series", "stored API responses to dated JSON batches of series records", "source", "target",
        run_date=True)
    job("trusted-movies", "raw catalog movies CSV to trusted Parquet", "source", "target")
    job("trusted-series", "raw catalog series CSV to trusted Parquet", "source", "target")
    job("trusted-api-snapshot", "landed JSON batches to a dated Parquet snapshot", "source", "target",
        run_date=True)
    job("trusted-movie-records", "landed movie records to a dated Parquet table", "source", "target", run_date=True)
    job("trusted-series-records", "landed series records to a dated Parquet table", "source", "target", run_date=True)
    job("media-lake", "every zone of the media lake for one day, from stored responses and catalog files",
        "source", "catalog", "target", run_date=True)
    job("star-schema", "trusted movies, series and catalog to dim_show, dim_actor and fact_ratings",
        "movies", "series", "catalog", "dim-show", "dim-actor", "fact-ratings")
    job("merge-titles", "upsert API titles (Parquet) into the trusted title table", "source", "target")
    job("merge-sales", "upsert sale rows (Parquet) into the trusted sales table", "source", "target")
    job("names-export", "names CSV to JSON partitioned by sex and year", "source", "target")
    job("names-report", "the whole names job", "source", "target")
    job("admissions-summary", "one year's admissions summary over CSV, exported as CSV", "source", "target")
    job("actors-report", "the actor reports from the quoted actor CSV", "source", "target")
    job("stream-titles", "stream API titles into the trusted title table", "source", "target", "checkpoint")
    job("stream-revenue", "stream sale rows into running seller revenue", "source", "target", "checkpoint")
    job("stream-daily-units", "stream sale rows into daily units with lateness", "source", "target", "checkpoint")
    return parser


def run(args: argparse.Namespace, spark=None) -> None:
    """Runs one parsed job; ``spark`` defaults to a new or existing session."""
    from quarry.plans import actors, admissions, names, star, zones
    from quarry.streaming import jobs as streams

    spark = spark or build_session(args.master, app_name=f"quarry-{args.job}")
    job = args.job
    if job == "land-raw-catalog":
        zones.land_raw_catalog_job(spark, args.source, args.target, args.run_date)
    elif job in ("ingest-movies", "ingest-series"):
        zones.ingest_records_job(spark, args.source, args.target, args.run_date,
                                 "movie" if job == "ingest-movies" else "tv")
    elif job in ("trusted-movies", "trusted-series"):
        zones.trusted_catalog_job(spark, args.source, args.target, "Movies" if job == "trusted-movies" else "Series")
    elif job == "trusted-api-snapshot":
        zones.trusted_api_snapshot_job(spark, args.source, args.target, args.run_date)
    elif job in ("trusted-movie-records", "trusted-series-records"):
        zones.trusted_records_job(spark, args.source, args.target, args.run_date,
                                  "movie" if job == "trusted-movie-records" else "tv")
    elif job == "media-lake":
        zones.media_lake_job(spark, args.source, args.catalog, args.target, args.run_date).show(200, truncate=False)
    elif job == "star-schema":
        star.star_schema_job(spark, args.movies, args.series, args.catalog, args.dim_show, args.dim_actor,
                             args.fact_ratings)
    elif job == "merge-titles":
        zones.merge_latest_titles_job(spark, spark.read.parquet(args.source), args.target)
    elif job == "merge-sales":
        zones.merge_current_sales_job(spark, spark.read.parquet(args.source), args.target)
    elif job == "names-export":
        names.names_export_job(spark, args.source, args.target)
    elif job == "names-report":
        names.names_report_job(spark, args.source, args.target)
    elif job == "admissions-summary":
        admissions.admissions_summary_job(spark, args.source, args.target)
    elif job == "actors-report":
        actors.actors_report_job(spark, args.source, args.target)
    else:
        schema = spark.read.parquet(args.source).schema
        runner = {"stream-titles": streams.run_titles_upsert, "stream-revenue": streams.run_seller_revenue,
                  "stream-daily-units": streams.run_daily_units}[job]
        runner(spark, args.source, schema, args.target, args.checkpoint)


def main(argv: Sequence[str] | None = None, spark=None) -> None:
    run(_parser().parse_args(argv), spark)


if __name__ == "__main__":
    main()
