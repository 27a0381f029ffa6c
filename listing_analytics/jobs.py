"""Every report as a job: a function of ``(spark, location, **parameters)``.

``location`` is the folder holding the four listing tables as
``<name>.parquet``.  Jobs that save tables take an ``output`` location; by
default it lies under the session's warehouse directory
(``spark.sql.warehouse.dir``), which on a cluster is shared storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from listing_analytics.plans import (
    activity,
    drivers,
    inventory,
    market,
    offers,
    price_levels,
    profiling,
    quality,
    quantiles,
    sales,
    seasonality,
)
from listing_analytics.sources import ingest, merging, refresh, sinks
from listing_analytics.sources.tables import load_tables, read_table, table_path
from listing_analytics.streaming import listings as streams


def _tables(spark: SparkSession, location: str):
    return load_tables(spark, location)


def _output(spark: SparkSession, name: str, location: str, output: str | None) -> str:
    """Default output: one folder per job and input location under the warehouse."""
    if output:
        return output
    tag = hashlib.sha1(location.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{sinks.default_output(spark, name)}/{tag}"


# Profiles of the tables.


def listing_overview(spark, location):
    return profiling.listing_overview(_tables(spark, location))


def listing_overview_for_city(spark, location, city_name: str = profiling.E.CORE_CITY):
    return profiling.listing_overview_for_city(_tables(spark, location), city_name)


def flats_preview(spark, location, n: int = 1000):
    return profiling.flats_preview(_tables(spark, location), n)


def city_directory(spark, location, n: int = 1000):
    return profiling.city_directory(_tables(spark, location), n)


def settlement_type_counts(spark, location):
    return profiling.settlement_type_counts(_tables(spark, location))


def settlement_type_counts_by_city(spark, location):
    return profiling.settlement_type_counts_by_city(_tables(spark, location))


def exposure_stats(spark, location):
    return profiling.exposure_stats(_tables(spark, location))


def price_per_sqm_stats(spark, location):
    return profiling.price_per_sqm_stats(_tables(spark, location))


def numeric_profile(spark, location):
    return profiling.numeric_profile(_tables(spark, location))


def outlier_limits(spark, location):
    return profiling.outlier_limits(_tables(spark, location))


def flats_without_outliers(spark, location):
    return profiling.flats_without_outliers(_tables(spark, location))


def outlier_flags(spark, location):
    return profiling.outlier_flags(_tables(spark, location))


def outlier_rule_impact(spark, location):
    return profiling.outlier_rule_impact(_tables(spark, location))


def flat_settlement_lookup(spark, location):
    return profiling.flat_settlement_lookup(_tables(spark, location))


def flat_position_flags(spark, location):
    return profiling.flat_position_flags(_tables(spark, location))


def typed_table_scan(spark, location, name: str = "advertisement"):
    return profiling.typed_table_scan(spark, location, name)


# Time on the market.


def prepared_listings(spark, location):
    return activity.prepared_listings(_tables(spark, location))


def activity_segments(spark, location):
    return activity.activity_segments(_tables(spark, location))


def yearly_activity_segments(spark, location):
    return activity.yearly_activity_segments(_tables(spark, location))


def activity_segments_by_settlement_type(spark, location):
    return activity.activity_segments_by_settlement_type(_tables(spark, location))


def activity_feature_means(spark, location):
    return activity.activity_feature_means(_tables(spark, location))


def regional_price_ratio(spark, location):
    return activity.regional_price_ratio(activity.activity_segments(_tables(spark, location)))


def floor_position_by_band(spark, location):
    return activity.floor_position_by_band(_tables(spark, location))


def liquidity_segments(spark, location):
    return activity.liquidity_segments(_tables(spark, location))


def room_class_price_stats(spark, location):
    return activity.room_class_price_stats(_tables(spark, location))


def unit_price_by_year(spark, location):
    return activity.unit_price_by_year(_tables(spark, location))


def active_vs_removed_price(spark, location):
    return activity.active_vs_removed_price(_tables(spark, location))


def unit_price_by_settlement(spark, location):
    return activity.unit_price_by_settlement(_tables(spark, location))


def days_on_market_by_price_band(spark, location):
    return activity.days_on_market_by_price_band(_tables(spark, location))


def unit_price_deciles_by_band(spark, location):
    return activity.unit_price_deciles_by_band(_tables(spark, location))


def activity_report_row_accounting(spark, location):
    return activity.activity_report_row_accounting(_tables(spark, location))


# Seasonality.


def listing_lifecycle(spark, location):
    return seasonality.listing_lifecycle(_tables(spark, location))


def monthly_seasonality(spark, location):
    return seasonality.monthly_seasonality(_tables(spark, location))


def seasonality_by_region(spark, location):
    return seasonality.seasonality_by_region(_tables(spark, location))


def seasonality_by_settlement_type(spark, location):
    return seasonality.seasonality_by_settlement_type(_tables(spark, location))


def publication_month_stats(spark, location):
    return seasonality.publication_month_stats(_tables(spark, location))


def removal_month_stats(spark, location):
    return seasonality.removal_month_stats(_tables(spark, location))


def supply_demand_gap(spark, location):
    return seasonality.supply_demand_gap(seasonality.monthly_seasonality(_tables(spark, location)))


def seasonal_price_spread(spark, location):
    return seasonality.seasonal_price_spread(seasonality.monthly_seasonality(_tables(spark, location)))


def calendar_month_series(spark, location):
    return seasonality.calendar_month_series(_tables(spark, location))


def rolling_12_month_publications(spark, location, first_month="2015-12", last_month="2018-12"):
    return seasonality.rolling_12_month_publications(_tables(spark, location), first_month, last_month)


def seasonality_by_year(spark, location):
    return seasonality.seasonality_by_year(_tables(spark, location))


# Market dynamics.


def active_inventory_by_month(spark, location, first_month="2015-01", last_month="2018-12"):
    return inventory.active_inventory_by_month(_tables(spark, location), first_month, last_month)


def monthly_absorption_rate(spark, location, first_month="2015-01", last_month="2018-12"):
    return inventory.monthly_absorption_rate(_tables(spark, location), first_month, last_month)


def publication_cohort_removal(spark, location):
    return inventory.publication_cohort_removal(_tables(spark, location))


def exposure_survival_curve(spark, location, extract_end=inventory.DEFAULT_EXTRACT_END):
    return inventory.exposure_survival_curve(_tables(spark, location), extract_end)


def exposure_survival_by_region(spark, location, extract_end=inventory.DEFAULT_EXTRACT_END):
    return inventory.exposure_survival_by_region(_tables(spark, location), extract_end)


def days_exposition_histogram(spark, location, width: float = 30):
    return inventory.days_exposition_histogram(_tables(spark, location), width)


def activity_band_distribution(spark, location):
    return inventory.activity_band_distribution(_tables(spark, location))


def late_publications(spark, location, extract_end=inventory.DEFAULT_EXTRACT_END):
    return inventory.late_publications(_tables(spark, location), extract_end)


def active_listing_age(spark, location, extract_end=inventory.DEFAULT_EXTRACT_END):
    return inventory.active_listing_age(_tables(spark, location), extract_end)


# Dashboard.


def market_slice(spark, location, date_from=None, date_to=None, room_classes=None, cities=None):
    return market.market_slice(_tables(spark, location), date_from, date_to, room_classes, cities)


def market_summary_by_month(spark, location, **filters):
    return market.market_summary_by_month(_tables(spark, location), **filters)


def market_summary_by_room_class(spark, location, **filters):
    return market.market_summary_by_room_class(_tables(spark, location), **filters)


def market_summary_by_settlement(spark, location, **filters):
    return market.market_summary_by_settlement(_tables(spark, location), **filters)


def dashboard_housing_type_filter(spark, location, room_classes=None, date_from=None, date_to=None, cities=None):
    return market.housing_type_summary(_tables(spark, location), room_classes, date_from, date_to, cities)


def top_settlements_by_listings(spark, location, k: int = 20):
    return market.top_settlements_by_listings(_tables(spark, location), k)


def listing_counts_by_kind_and_year(spark, location):
    return market.listing_counts_by_kind_and_year(_tables(spark, location))


def listing_counts_by_normalized_settlement(spark, location):
    return market.listing_counts_by_normalized_settlement(_tables(spark, location))


def dashboard_extract(spark, location, output: str | None = None):
    """Writes the dashboard listing table partitioned by publication month; returns it read back."""
    out = _output(spark, "dashboard_extract", location, output)
    table = market.dashboard_table_by_month(_tables(spark, location))
    return sinks.publish_table(table, out, partition_by=["publish_month"])


def publish_activity_report(spark, location, output: str | None = None):
    """Saves the activity report partitioned by region; returns the saved table read back."""
    out = _output(spark, "activity_segments", location, output)
    report = activity.activity_segments(_tables(spark, location))
    return sinks.publish_table(report, out, partition_by=["region"])


def publish_seasonality_report(spark, location, output: str | None = None):
    """Saves the seasonality report; returns the saved table read back."""
    out = _output(spark, "monthly_seasonality", location, output)
    report = seasonality.monthly_seasonality(_tables(spark, location))
    return sinks.publish_table(report, out)


# Data quality.


def listing_quality_issues(spark, location, extract_end=inventory.DEFAULT_EXTRACT_END):
    return quality.listing_quality_issues(_tables(spark, location), extract_end)


def flat_quality_issues(spark, location):
    return quality.flat_quality_issues(_tables(spark, location))


def unmatched_reference_keys(spark, location):
    return quality.unmatched_reference_keys(_tables(spark, location))


def repeated_listing_rows(spark, location):
    return quality.repeated_listing_rows(_tables(spark, location))


def flats_without_listing(spark, location):
    return quality.flats_without_listing(_tables(spark, location))


def settlement_name_variants(spark, location):
    return quality.settlement_name_variants(_tables(spark, location))


def price_outlier_listings(spark, location):
    return quality.price_outlier_listings(_tables(spark, location))


def settlement_name_typos(spark, location, max_edits: int = 1):
    return quality.settlement_name_typos(_tables(spark, location), max_edits)


# Single listings against others, drivers of the time on the market, price levels.


def relisting_periods(spark, location, gap_days: float = 30):
    return offers.relisting_periods(_tables(spark, location), gap_days)


def active_listing_price_check(spark, location, since="2017-01-01"):
    return offers.active_listing_price_check(_tables(spark, location), since)


def active_listing_outlook(spark, location, extract_end=inventory.DEFAULT_EXTRACT_END, horizon: float = 90):
    return offers.active_listing_outlook(_tables(spark, location), extract_end, horizon)


def match_sales_to_listings(spark, location, max_days: int = 90):
    return sales.match_sales_to_listings(read_table(spark, location, "sale_registry"), _tables(spark, location), max_days)


def realised_price_by_band(spark, location):
    return sales.realised_price_by_band(read_table(spark, location, "sale_registry"), _tables(spark, location))


def time_on_market_drivers(spark, location):
    return drivers.time_on_market_drivers(_tables(spark, location))


def removal_hazard_ratios(spark, location, extract_end=inventory.DEFAULT_EXTRACT_END):
    return drivers.removal_hazard_ratios(_tables(spark, location), extract_end)


def mix_adjusted_price_index(spark, location):
    return price_levels.mix_adjusted_price_index(_tables(spark, location))


def price_change_points(spark, location, strength: float = 10):
    return price_levels.price_change_points(_tables(spark, location), strength)


def unit_price_model(spark, location, test_from="2018-01-01"):
    return price_levels.unit_price_model(_tables(spark, location), test_from)


# Quantiles.


def unit_price_quantiles_by_region(spark, location):
    return quantiles.unit_price_quantiles_by_region(_tables(spark, location))


def approx_unit_price_quantiles(spark, location):
    return quantiles.approx_unit_price_quantiles(_tables(spark, location))


def approx_median_days_by_region(spark, location):
    return quantiles.approx_median_days_by_region(_tables(spark, location))


# Intake.


def ingest_listings(spark, location, output: str | None = None):
    """Batch intake: typed read, de-duplication, saved listing, flat and quarantine tables."""
    return ingest.ingest_listings(spark, location, _output(spark, "ingest_listings", location, output))


def merge_listing_extract(spark, location, output: str | None = None, as_of="2018-12-31"):
    """Stores the listings as of a day, then merges the whole extract into them; returns the merged table."""
    out = _output(spark, "merge_listing_extract", location, output)
    return merging.merge_listing_extract(spark, location, out, as_of)


def refresh_dashboard_months(spark, location, output: str | None = None, as_of="2018-12-31"):
    """Saves the dashboard table as of a day, then rewrites the months that the whole extract changes; returns all months."""
    out = _output(spark, "refresh_dashboard_months", location, output)
    return merging.refresh_dashboard_months(spark, location, out, as_of)


def refresh_reports(spark, location, output: str | None = None):
    """The scheduled run: clean tables, quarantines, both reports and the dashboard table; returns their row counts."""
    return refresh.refresh_reports(spark, location, _output(spark, "refresh_reports", location, output))


def ingest_listings_stream(spark, location, output: str | None = None, checkpoint: str | None = None):
    """Streaming intake of the listing rows under ``location``; returns the listing table."""
    out = _output(spark, "ingest_listings_stream", location, output)
    folder, file_filter = streams.stream_source(spark, table_path(location, "advertisement"))
    return streams.ingest_listings_stream(spark, folder, out, checkpoint, file_filter=file_filter)


def publication_month_stats_stream(spark, location, output: str | None = None, checkpoint: str | None = None):
    """Streaming monthly publication counts of the listing rows under ``location``."""
    out = _output(spark, "publication_month_stats_stream", location, output)
    folder, file_filter = streams.stream_source(spark, table_path(location, "advertisement"))
    return streams.publication_month_stats_stream(spark, folder, out, checkpoint, file_filter=file_filter)


__all__ = [name for name, value in list(globals().items()) if callable(value) and not name.startswith("_")
           and getattr(value, "__module__", "") == __name__]


def run(spark: SparkSession, name: str, location: str, **parameters) -> DataFrame:
    """Runs the job called ``name``."""
    if name not in __all__ or name == "run":
        raise KeyError(f"unknown job {name!r}")
    return globals()[name](spark, location, **parameters)
