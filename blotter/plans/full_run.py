"""The whole analysis in one run: read the extracts and lookup, clean, report.

The clean table is written once, partitioned by year, and every report reads
that stored table.  The write cuts the lineage, so a lost executor costs a
re-read of the stored files rather than a re-parse of the CSV extracts, and
each report scans only the columns it needs.  Each report is written to its
own Parquet folder under ``out_dir``.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import reports, sketches
from blotter.operators.cleaning import clean_incidents
from blotter.plans.workspace import write_partitioned_by_year
from blotter.sources.extracts import read_area_lookup, read_incident_extracts

# Reports of the full run, by output folder name.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "location_counts": reports.location_counts,
    "singleton_locations": reports.singleton_locations,
    "singleton_location_incidents": reports.singleton_location_incidents,
    "top_locations": reports.top_locations,
    "top_locations_per_district": reports.top_locations_per_district,
    "homicides_per_year": reports.homicides_per_year,
    "incidents_per_year": reports.incidents_per_year,
    "arrests_per_year": reports.arrests_per_year,
    "arrest_ratio_per_year": reports.arrest_ratio_per_year,
    "arrest_ratio_per_district": reports.arrest_ratio_per_district,
    "arrest_ratio_per_type": reports.arrest_ratio_per_type,
    "arrest_ratio_per_community": reports.arrest_ratio_per_community,
    "arrest_ratio_per_hour": reports.arrest_ratio_per_hour,
    "domestic_ratio_per_year": reports.domestic_ratio_per_year,
    "arrest_ratio_per_beat": reports.arrest_ratio_per_beat,
    "beats_in_several_districts": reports.beats_in_several_districts,
    "domestic_incidents_by_type_year": reports.domestic_incidents_by_type_year,
    "incidents_per_ward_year": reports.incidents_per_ward_year,
    "incidents_per_district_year": reports.incidents_per_district_year,
    "incidents_per_type_year": reports.incidents_per_type_year,
    "homicides_per_community_year": reports.homicides_per_community_year,
    "type_change_year_over_year": reports.type_change_year_over_year,
    "most_common_type_per_year": reports.most_common_type_per_year,
    "least_common_type_per_year": reports.least_common_type_per_year,
    "top_types_by_yearly_average": reports.top_types_by_yearly_average,
    "top_arrest_types_by_yearly_average": reports.top_arrest_types_by_yearly_average,
    "average_incidents_by_hour": reports.average_incidents_by_hour,
    "hourly_counts_by_type": reports.hourly_counts_by_type,
    "monthly_incident_counts": reports.monthly_incident_counts,
    "weekday_hour_profile": reports.weekday_hour_profile,
    "rolling_28_day_counts_by_district": reports.rolling_28_day_counts_by_district,
    "unparsable_dates": reports.unparsable_dates,
    "district_summary": reports.district_summary,
    "lowest_incident_districts": reports.lowest_incident_districts,
    "highest_incident_districts": reports.highest_incident_districts,
    "lowest_homicide_districts": reports.lowest_homicide_districts,
    "highest_homicide_districts": reports.highest_homicide_districts,
    "lowest_homicide_communities": reports.lowest_homicide_communities,
    "highest_homicide_communities": reports.highest_homicide_communities,
    "approx_distinct_locations": sketches.approx_distinct_locations,
    "approx_distinct_cases_per_year": sketches.approx_distinct_cases_per_year,
    "approx_daily_count_quantiles_by_district": sketches.approx_daily_count_quantiles_by_district,
    "heavy_hitter_locations": sketches.heavy_hitter_locations,
}

CLEAN_TABLE = "clean_incidents"


def full_report_run(spark: SparkSession, extracts_path: str, areas_path: str, out_dir: str,
                    dedupe: bool = False, csv_options: dict | None = None,
                    concurrent_reports: int = 4) -> DataFrame:
    """Run every report from the CSV extracts; returns one row per written table.

    ``out_dir`` must not exist yet.  The result lists each table's name, its
    folder and its row count (read from the written files).  Reports are
    independent, so up to ``concurrent_reports`` of them are submitted at once
    from driver threads; their small final stages then overlap instead of
    leaving executors idle between jobs.
    """
    out = out_dir.rstrip("/")
    raw = read_incident_extracts(spark, extracts_path, csv_options)
    areas = read_area_lookup(spark, areas_path, csv_options)
    clean_path = f"{out}/{CLEAN_TABLE}"
    clean = write_partitioned_by_year(clean_incidents(raw, areas, dedupe=dedupe), clean_path)

    def write_report(name: str) -> tuple[str, str, int]:
        path = f"{out}/{name}"
        REPORTS[name](clean).write.mode("errorifexists").parquet(path)
        return name, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, concurrent_reports)) as pool:
        counts = list(pool.map(write_report, REPORTS))
    counts.append((CLEAN_TABLE, clean_path, clean.count()))
    return spark.createDataFrame(counts, "table string, path string, n_rows bigint").orderBy(F.col("table"))


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m blotter.plans.full_run EXTRACTS LOOKUP OUT_DIR [--dedupe]``."""
    import argparse

    parser = argparse.ArgumentParser(description="Clean the incident extracts and write every report.")
    parser.add_argument("extracts", help="extract files: a folder, file or glob of headered CSV files")
    parser.add_argument("lookup", help="the community area lookup CSV file")
    parser.add_argument("out_dir", help="new folder for the clean table and the reports")
    parser.add_argument("--dedupe", action="store_true", help="drop raw rows that repeat another row in every column")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("incident-reports").getOrCreate()
    full_report_run(spark, args.extracts, args.lookup, args.out_dir, dedupe=args.dedupe).show(len(REPORTS) + 1, False)


if __name__ == "__main__":
    main()
