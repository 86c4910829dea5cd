"""Jobs over fetched index pages and landed CSV files, and the partitioned match layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelab.operators import cleaning
from fixturelab.plans.results import result_bookmakers
from fixturelab.session import shared_dir
from fixturelab.sources import countries, landed, pages, sinks
from fixturelab.sources.tables import read_table

UNION_COLUMNS = ("div", "match_date", "home_team", "away_team", "home_goals", "away_goals", "full_time_result",
                 "home_reds", "away_reds", "odds_b365_h", "odds_b365_d", "odds_b365_a", "div_name", "season")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_pages")


def page_links(spark: SparkSession, data_dir: str, suffix: str = ".csv") -> DataFrame:
    """Per fetched page, the links whose target ends in the suffix, in page order."""
    return pages.page_links(_pages(spark, data_dir), suffix)


def preferred_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, the first link labelled CSV if any, else all its .csv links."""
    return pages.preferred_links(_pages(spark, data_dir))


def country_index(spark: SparkSession, data_dir: str, countries: list[str] | None = None) -> DataFrame:
    """Country result pages linked from the fetched pages."""
    return pages.country_index(_pages(spark, data_dir), countries=countries)


def season_manifest(spark: SparkSession, data_dir: str, seasons: list[str] | None = None) -> DataFrame:
    """Season files of every page: season code, absolute url and storage target."""
    return pages.season_manifest(_pages(spark, data_dir), seasons)


def discover_season_files(spark: SparkSession, data_dir: str, seasons: list[str] | None = None,
                          out_path: str | None = None) -> DataFrame:
    """Every season file the country pages offer; the manifest is written and read back."""
    manifest = pages.discover_season_files(_pages(spark, data_dir), seasons)
    return sinks.write_table(manifest, out_path or shared_dir(spark, "season-manifest"))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest rows not landed yet, plus every all-seasons file (always refreshed)."""
    manifest = pages.discover_season_files(_pages(spark, data_dir))
    return pages.pending_files(manifest, read_table(spark, data_dir, "landed_files", ["path"]))


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def csv_scan(spark: SparkSession, data_dir: str, path: str | None = None,
             columns: tuple[str, ...] = landed.FULL_FILE_COLUMNS) -> DataFrame:
    """One landed CSV file (default: the first all-seasons file by path) as header-bound strings."""
    files = _landed(spark, data_dir)
    if path is None:
        first = files.where(F.col("path").endswith("full.csv")).agg(F.min("path")).first()[0]
        path = first if first is not None else ""
    return landed.csv_scan(files, path, columns)


def csv_tree_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest landed season file in one table, tagged from its path."""
    return landed.csv_tree_scan(_landed(spark, data_dir))


def csv_tolerant_scan(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Encoding and kept, blank and long line counts per latest file; long lines are quarantined."""
    report, rejected = landed.line_report(_landed(spark, data_dir))
    sinks.write_table(rejected, quarantine_path or shared_dir(spark, "rejected-lines"))
    return report


def country_results(spark: SparkSession, data_dir: str, store: str | None = None,
                    rejected_path: str | None = None) -> DataFrame:
    """Results of all landed files from one stored table per country; lines that are too long are set aside."""
    store = store or shared_dir(spark, "country-results")
    countries.land_results(_landed(spark, data_dir), store, rejected_path or shared_dir(spark, "rejected-lines"))
    return countries.stored_results(spark, store).select(*countries.RESULT_COLUMNS)


def union_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded results and newly landed season files in one table by column name."""
    loaded = read_table(spark, data_dir, "match_rows").select(
        F.col("source_file").alias("source"), *[F.col(c) for c in UNION_COLUMNS])
    fresh = csv_tree_scan(spark, data_dir).select(F.col("path").alias("source"), *[
        F.col(c) for c in UNION_COLUMNS if c in landed.SEASON_FILE_COLUMNS_OUT or c in ("div_name", "season")])
    return loaded.unionByName(fresh, allowMissingColumns=True).select("source", *UNION_COLUMNS)


def partitioned_sink(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write clean matches by country, division and season, and read the whole layout back."""
    raw = read_table(spark, data_dir, "match_rows")
    clean = cleaning.clean_matches(raw, result_bookmakers(spark, data_dir), ordered=False)
    countries = read_table(spark, data_dir, "divisions").select("div", "country")
    with_country = clean.join(countries, "div", "left").select(*cleaning.CLEAN_COLUMNS, "country")
    path = out_path or shared_dir(spark, "matches-by-country")
    sinks.write_partitioned(with_country, path)
    return sinks.read_partitioned(spark, path, with_country)


def csv_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Export clean matches as headed CSV without an index and return what reads back."""
    raw = read_table(spark, data_dir, "match_rows")
    clean = cleaning.clean_matches(raw, result_bookmakers(spark, data_dir), ordered=False)
    path = out_path or shared_dir(spark, "clean-matches-csv")
    sinks.write_csv(clean, path)
    return sinks.read_csv(spark, path, clean.schema)


def feature_table_load(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Export the feature table as headed CSV and reload it with ``date`` typed as a date."""
    from fixturelab.plans.features import training_table

    table = training_table(spark, data_dir)
    path = out_path or shared_dir(spark, "feature-table-csv")
    sinks.write_csv(table, path)
    return sinks.read_csv(spark, path, table.schema)
