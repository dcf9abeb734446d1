"""Physical plans: no Python evaluation, no whole-table window, partial limits for best-row picks."""

from __future__ import annotations

import inspect
import re

import pytest

from quarry.plans import actors, analysis, apps, catalog, library, media, names, sales, star, toolkit

# Calling these writes files or fits a model, so their plans are checked by running them elsewhere.
EAGER = {"app_rating_model_from_tables", "star_schema_job_from_tables", "apps_rejected_rows_from_tables",
         "star_dim_show_from_tables", "star_dim_actor_from_tables", "star_fact_ratings_from_tables"}
PLAN_MODULES = [sales, library, apps, actors, names, media, catalog, star, analysis]


def _report_queries():
    found = []
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_from_tables") and fn.__module__ == module.__name__ and name not in EAGER:
                found.append(fn)
    for name, fn in inspect.getmembers(toolkit, inspect.isfunction):
        if fn.__module__ == toolkit.__name__ and list(inspect.signature(fn).parameters) == ["spark", "folder"] \
                and not name.startswith(("scan_", "sink_", "sql_over")):
            found.append(fn)
    return found


QUERIES = _report_queries()
WINDOW_SPEC = re.compile(r"windowspecdefinition\(([^,)]*)")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[f"{f.__module__.rsplit('.', 1)[-1]}.{f.__name__}" for f in QUERIES])
def test_plan_stays_in_the_jvm_and_windows_are_partitioned(spark, odd, query):
    plan = _plan(query(spark, odd))
    assert "Python" not in plan and "ArrowEval" not in plan
    for first_arg in WINDOW_SPEC.findall(plan):
        unpartitioned = " ASC" in first_arg or " DESC" in first_arg or first_arg.startswith("specifiedwindowframe")
        assert not unpartitioned or first_arg.startswith("__block"), f"window over the whole input: {first_arg}"


def test_best_row_picks_limit_before_the_shuffle(spark, odd):
    for df in (sales.sales_current_version_from_tables(spark, odd), media.api_titles_latest_from_tables(spark, odd),
               apps.apps_top_reviews_from_tables(spark, odd)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan
