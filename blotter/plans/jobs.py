"""One job per report or table, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding ``incident_reports.parquet``,
``community_areas.parquet`` and ``incident_updates.parquet``.  Jobs build one
lazy plan over those tables; the few that must persist a table (the clean
table, quarantines, merged state) write it under the session's checkpoint
folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import (
    area_scores,
    arrest_model,
    boundaries,
    cleaning,
    density,
    forecast,
    history,
    hotspots,
    level_shifts,
    linkage,
    profiles,
    reports,
    runs,
    sequences,
    sketches,
    surges,
    updates,
)
from blotter.plans.tables import (
    INCIDENT_REPORTS,
    INCIDENT_UPDATES,
    incident_updates,
    raw_areas,
    raw_incidents,
    table_files,
)
from blotter.plans.workspace import run_folder, stored, write_partitioned_by_year
from blotter.streaming import alerts as stream_alerts
from blotter.streaming import counts as stream_counts
from blotter.streaming import updates as stream_updates


def _clean(spark: SparkSession, tables_dir: str, dedupe: bool = False) -> DataFrame:
    return cleaning.clean_incidents(raw_incidents(spark, tables_dir), raw_areas(spark, tables_dir), dedupe=dedupe)


# Raw-table profiles

def distinct_primary_types_raw(spark, tables_dir):
    return cleaning.distinct_values(raw_incidents(spark, tables_dir), "primary_type")


def distinct_primary_types_clean(spark, tables_dir):
    raw = raw_incidents(spark, tables_dir)
    return cleaning.distinct_values(cleaning.normalize_primary_type(raw), "primary_type")


def distinct_districts_raw(spark, tables_dir):
    return cleaning.distinct_values(raw_incidents(spark, tables_dir), "district")


def distinct_districts_clean(spark, tables_dir):
    return cleaning.distinct_values(cleaning.clean_district(raw_incidents(spark, tables_dir)), "district")


def distinct_years_raw(spark, tables_dir):
    return cleaning.distinct_values(cleaning.clean_district(raw_incidents(spark, tables_dir)), "year")


def distinct_years_clean(spark, tables_dir):
    kept = cleaning.keep_valid_years(cleaning.clean_district(raw_incidents(spark, tables_dir)))
    return cleaning.distinct_values(kept, "year")


def normalize_primary_type(spark, tables_dir):
    return cleaning.normalize_primary_type(raw_incidents(spark, tables_dir))


def clean_district(spark, tables_dir):
    return cleaning.clean_district(raw_incidents(spark, tables_dir))


def keep_valid_years(spark, tables_dir):
    return cleaning.keep_valid_years(raw_incidents(spark, tables_dir))


def area_dimension(spark, tables_dir):
    return cleaning.area_dimension(raw_areas(spark, tables_dir))


def attach_community(spark, tables_dir):
    dim = cleaning.area_dimension(raw_areas(spark, tables_dir))
    return cleaning.attach_community(raw_incidents(spark, tables_dir), dim)


def duplicate_audit(spark, tables_dir):
    return cleaning.duplicate_audit(raw_incidents(spark, tables_dir))


def drop_duplicate_rows(spark, tables_dir):
    return cleaning.drop_duplicate_rows(raw_incidents(spark, tables_dir))


def multi_incident_cases(spark, tables_dir):
    return reports.multi_incident_cases(raw_incidents(spark, tables_dir))


def profile_incident_extracts(spark, tables_dir):
    return profiles.profile_columns(raw_incidents(spark, tables_dir))


# Clean tables and validation outputs

def clean_incidents(spark, tables_dir):
    """Build the clean table and store it partitioned by year."""
    return write_partitioned_by_year(_clean(spark, tables_dir), run_folder(spark, "clean_incidents"))


def clean_incidents_deduplicated(spark, tables_dir):
    """Build the clean table from distinct raw rows and store it partitioned by year."""
    return write_partitioned_by_year(
        _clean(spark, tables_dir, dedupe=True), run_folder(spark, "clean_incidents_deduplicated")
    )


def cleaning_rejection_counts(spark, tables_dir):
    return cleaning.cleaning_rejection_counts(raw_incidents(spark, tables_dir), raw_areas(spark, tables_dir))


def quarantine_rejected_rows(spark, tables_dir):
    """Store every rejected raw row with its reason and return the stored table."""
    rejected = cleaning.quarantine_rejected_rows(raw_incidents(spark, tables_dir), raw_areas(spark, tables_dir))
    path = run_folder(spark, "quarantine_rejected_rows")
    rejected.write.mode("errorifexists").partitionBy("reason").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path).select(*rejected.columns)


def locate_incidents_in_areas(spark, tables_dir):
    return boundaries.locate_incidents_in_areas(raw_incidents(spark, tables_dir), raw_areas(spark, tables_dir))


def rescue_rejected_incidents(spark, tables_dir):
    return boundaries.rescue_rejected_incidents(raw_incidents(spark, tables_dir), raw_areas(spark, tables_dir))


# Reports over the clean table

def _report(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_clean(spark, tables_dir))

    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


location_counts = _report(reports.location_counts)
singleton_locations = _report(reports.singleton_locations)
singleton_location_incidents = _report(reports.singleton_location_incidents)
top_locations = _report(reports.top_locations)
top_locations_per_district = _report(reports.top_locations_per_district)
homicides_per_year = _report(reports.homicides_per_year)
incidents_per_year = _report(reports.incidents_per_year)
arrests_per_year = _report(reports.arrests_per_year)
arrest_ratio_per_year = _report(reports.arrest_ratio_per_year)
arrest_ratio_per_district = _report(reports.arrest_ratio_per_district)
arrest_ratio_per_type = _report(reports.arrest_ratio_per_type)
arrest_ratio_per_community = _report(reports.arrest_ratio_per_community)
arrest_ratio_per_hour = _report(reports.arrest_ratio_per_hour)
domestic_ratio_per_year = _report(reports.domestic_ratio_per_year)
arrest_ratio_per_beat = _report(reports.arrest_ratio_per_beat)
beats_in_several_districts = _report(reports.beats_in_several_districts)
domestic_incidents_by_type_year = _report(reports.domestic_incidents_by_type_year)
incidents_per_ward_year = _report(reports.incidents_per_ward_year)
incidents_per_district_year = _report(reports.incidents_per_district_year)
incidents_per_type_year = _report(reports.incidents_per_type_year)
homicides_per_community_year = _report(reports.homicides_per_community_year)
type_change_year_over_year = _report(reports.type_change_year_over_year)
most_common_type_per_year = _report(reports.most_common_type_per_year)
least_common_type_per_year = _report(reports.least_common_type_per_year)
top_types_by_yearly_average = _report(reports.top_types_by_yearly_average)
top_arrest_types_by_yearly_average = _report(reports.top_arrest_types_by_yearly_average)
average_incidents_by_hour = _report(reports.average_incidents_by_hour)
hourly_counts_by_type = _report(reports.hourly_counts_by_type)
monthly_incident_counts = _report(reports.monthly_incident_counts)
weekday_hour_profile = _report(reports.weekday_hour_profile)
rolling_28_day_counts_by_district = _report(reports.rolling_28_day_counts_by_district)
unparsable_dates = _report(reports.unparsable_dates)
district_summary = _report(reports.district_summary)
lowest_incident_districts = _report(reports.lowest_incident_districts)
highest_incident_districts = _report(reports.highest_incident_districts)
lowest_homicide_districts = _report(reports.lowest_homicide_districts)
highest_homicide_districts = _report(reports.highest_homicide_districts)
lowest_homicide_communities = _report(reports.lowest_homicide_communities)
highest_homicide_communities = _report(reports.highest_homicide_communities)


# Bursts of incidents

def near_repeat_incidents(spark, tables_dir):
    return surges.near_repeat_incidents(_clean(spark, tables_dir))


def district_surge_days(spark, tables_dir):
    """Days with unusually many incidents; raw rows that repeat another count once."""
    return surges.district_surge_days(_clean(spark, tables_dir, dedupe=True))


# Sketches

approx_distinct_locations = _report(sketches.approx_distinct_locations)
approx_distinct_cases_per_year = _report(sketches.approx_distinct_cases_per_year)
approx_daily_count_quantiles_by_district = _report(sketches.approx_daily_count_quantiles_by_district)
heavy_hitter_locations = _report(sketches.heavy_hitter_locations)


# Correction feed
#
# These jobs read the clean table without removing whole-row duplicates
# first: the incident base keeps one row per id anyway, and skipping the
# distinct avoids shuffling every raw column.

def apply_incident_updates(spark, tables_dir):
    """Merge the correction feed into the incident state and store it keyed by id."""
    state = updates.apply_incident_updates(_clean(spark, tables_dir), incident_updates(spark, tables_dir))
    path = run_folder(spark, "incident_state")
    state.repartition("id").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*updates.STATE_COLUMNS)


def orphan_updates(spark, tables_dir):
    """Store correction messages naming no known incident in a quarantine table."""
    orphans = updates.orphan_updates(_clean(spark, tables_dir), incident_updates(spark, tables_dir))
    path = run_folder(spark, "orphan_updates")
    orphans.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*orphans.columns)


def correction_counts_per_field(spark, tables_dir):
    return updates.correction_counts_per_field(_clean(spark, tables_dir), incident_updates(spark, tables_dir))


def incident_version_history(spark, tables_dir):
    return history.incident_version_history(_clean(spark, tables_dir), incident_updates(spark, tables_dir))


def restated_reports(spark, tables_dir):
    return history.restated_reports(_clean(spark, tables_dir), incident_updates(spark, tables_dir))


def figures_as_known_each_month(spark, tables_dir):
    return history.figures_as_known_each_month(_clean(spark, tables_dir), incident_updates(spark, tables_dir))


def late_corrections_per_field(spark, tables_dir):
    return updates.late_corrections_per_field(incident_updates(spark, tables_dir))


def update_latency_profile(spark, tables_dir):
    return updates.update_latency_profile(incident_updates(spark, tables_dir))


# Case linkage

def case_linked_incident_groups(spark, tables_dir):
    return linkage.case_linked_incident_groups(raw_incidents(spark, tables_dir))


# Streams

def _stream_counts(spark, tables_dir, name, count, keys, dedupe=False):
    source = table_files(tables_dir, INCIDENT_REPORTS)
    schema = raw_incidents(spark, tables_dir).schema
    folder = run_folder(spark, name)
    raw = stream_counts.raw_stream(spark, source, schema)
    return stream_counts.streaming_counts(
        raw, raw_areas(spark, tables_dir), count, keys, f"{folder}/table", f"{folder}/checkpoint", dedupe=dedupe
    )


def streaming_incidents_per_year(spark, tables_dir):
    return _stream_counts(spark, tables_dir, "streaming_incidents_per_year", stream_counts.yearly_counts, ["year"])


def streaming_location_counts(spark, tables_dir):
    return _stream_counts(
        spark, tables_dir, "streaming_location_counts", stream_counts.location_counts, ["location_description"]
    )


def streaming_daily_counts_by_district(spark, tables_dir):
    return _stream_counts(
        spark, tables_dir, "streaming_daily_counts_by_district", stream_counts.daily_district_counts,
        ["district", "incident_date"],
    )


def streaming_deduplicated_yearly_counts(spark, tables_dir):
    return _stream_counts(
        spark, tables_dir, "streaming_deduplicated_yearly_counts", stream_counts.yearly_counts, ["year"], dedupe=True
    )


def live_surge_alerts(spark, tables_dir):
    folder = run_folder(spark, "live_surge_alerts")
    raw = stream_counts.raw_stream(spark, table_files(tables_dir, INCIDENT_REPORTS), raw_incidents(spark, tables_dir).schema)
    return stream_alerts.live_surge_alerts(raw, raw_areas(spark, tables_dir), f"{folder}/table", f"{folder}/checkpoint")


def stream_incident_updates(spark, tables_dir):
    source = table_files(tables_dir, INCIDENT_UPDATES)
    schema = incident_updates(spark, tables_dir).schema
    folder = run_folder(spark, "stream_incident_updates")
    feed = spark.readStream.schema(schema).parquet(source)
    state = stream_updates.stream_incident_updates(
        feed, _clean(spark, tables_dir), f"{folder}/changes", f"{folder}/checkpoint"
    )
    return state.select(*updates.STATE_COLUMNS)


# Places and periods that stand out

def blocks_hit_in_any_months(spark, tables_dir):
    """Store a summary of every month, then answer all spans from the stored ones."""
    return sketches.blocks_hit_in_any_months(stored(sketches.monthly_block_summaries(_clean(spark, tables_dir)), "monthly-block-summaries"))


def code_dependencies(spark, tables_dir):
    return profiles.code_dependencies(raw_incidents(spark, tables_dir))


def incident_density_clusters(spark, tables_dir):
    return density.incident_density_clusters(_clean(spark, tables_dir))


def area_neighbour_hotspots(spark, tables_dir):
    return area_scores.area_neighbour_hotspots(_clean(spark, tables_dir), raw_areas(spark, tables_dir))


def monthly_level_shifts(spark, tables_dir):
    return level_shifts.monthly_level_shifts(_clean(spark, tables_dir))


def block_incident_sessions(spark, tables_dir):
    return runs.block_incident_sessions(runs.timed_incidents(_clean(spark, tables_dir)))


def offence_sequences_per_block(spark, tables_dir):
    return sequences.offence_sequences_per_block(_clean(spark, tables_dir))


def time_to_next_incident(spark, tables_dir):
    return runs.time_to_next_incident(runs.timed_incidents(_clean(spark, tables_dir)))


def incident_subtotals(spark, tables_dir):
    return reports.incident_subtotals(_clean(spark, tables_dir))


def arrest_ratio_change_by_cause(spark, tables_dir):
    return reports.arrest_ratio_change_by_cause(_clean(spark, tables_dir))


# Models

def location_hotspot_clusters(spark, tables_dir):
    return hotspots.location_hotspot_clusters(_clean(spark, tables_dir))


def arrest_prediction(spark, tables_dir):
    """Fit on the deduplicated clean table of 2002 to 2014, keep the model, score 2015 and 2016."""
    model_path = run_folder(spark, "arrest_model")
    return arrest_model.arrest_prediction(_clean(spark, tables_dir, dedupe=True), model_path)


def daily_incident_forecast(spark, tables_dir):
    return forecast.daily_incident_forecast(_clean(spark, tables_dir))
