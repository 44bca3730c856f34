"""Properties every clean table and report must keep, and the shape of the plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.operators import cleaning, reports
from blotter.plans import jobs
from blotter.plans.tables import raw_areas, raw_incidents
from tests.conftest import data_dir, spark_rows


@pytest.fixture(scope="module")
def tables(spark):
    d = data_dir("odd")
    return raw_incidents(spark, d), raw_areas(spark, d)


@pytest.fixture(scope="module")
def clean(tables):
    return cleaning.clean_incidents(*tables)


def test_category_rule_and_dedupe_are_idempotent(tables):
    raw, _ = tables
    once = cleaning.normalize_primary_type(raw)
    assert spark_rows(cleaning.normalize_primary_type(once)) == spark_rows(once)
    distinct = cleaning.drop_duplicate_rows(raw)
    assert spark_rows(cleaning.drop_duplicate_rows(distinct)) == spark_rows(distinct)


def test_counts_add_up(clean):
    total = clean.count()
    assert reports.incidents_per_year(clean).agg(F.sum("n")).first()[0] == total
    assert reports.location_counts(clean).agg(F.sum("n")).first()[0] == total
    per_year = dict(rows := [tuple(r) for r in reports.incidents_per_year(clean).collect()])
    assert rows
    for year, n in reports.arrests_per_year(clean).collect():
        assert n <= per_year[year]
    for r in reports.arrest_ratio_per_year(clean).collect():
        assert r.arrest_ratio is None or 0 <= r.arrest_ratio <= 100


def test_reports_are_ordered(clean):
    years = [r.year for r in reports.incidents_per_year(clean).collect()]
    assert years == sorted(years)
    top = [r.n for r in reports.top_locations(clean).collect()]
    assert top == sorted(top, reverse=True)
    hours = [r.avg_n for r in reports.average_incidents_by_hour(clean).collect()]
    assert hours == sorted(hours, reverse=True)


def test_repartitioned_input_gives_the_same_reports(tables):
    raw, areas = tables
    a = cleaning.clean_incidents(raw, areas)
    b = cleaning.clean_incidents(raw.repartition(7, "case_number"), areas)
    for report in (reports.most_common_type_per_year, reports.district_summary, reports.arrest_ratio_per_year,
                   reports.singleton_location_incidents):
        assert spark_rows(report(a)) == spark_rows(report(b))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_broadcast_the_lookup(clean):
    for report in (reports.arrest_ratio_per_year, reports.most_common_type_per_year,
                   reports.hourly_counts_by_type, reports.singleton_location_incidents):
        plan = plan_text(report(clean))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
        assert "SortMergeJoin" not in plan


def test_reports_read_the_incidents_once(clean):
    for report in (reports.arrest_ratio_per_year, reports.most_common_type_per_year,
                   reports.least_common_type_per_year, reports.hourly_counts_by_type,
                   reports.singleton_location_incidents):
        plan = plan_text(report(clean))
        assert plan.count("incident_reports") == 1, report.__name__


def test_correction_counts_shuffle_only_the_columns_they_use(spark):
    plan = plan_text(jobs.correction_counts_per_field(spark, data_dir("odd")))
    shuffles = [part for part in plan.split("Exchange")[1:] if part.lstrip().startswith("hashpartitioning")]
    assert shuffles
    for part in shuffles:
        keys = part.split("), ")[0]
        assert "latitude" not in keys and "block" not in keys, keys
