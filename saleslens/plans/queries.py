"""Ready-to-run queries over a data folder.

Every function here takes ``(spark, data_dir)``, reads the tables of that
folder (``order_lines``, ``workbook_files``, ``slice_requests``) and returns
a DataFrame. Queries over cleaned lines share one staged copy of them per
folder (see ``saleslens.plans.staging``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslens.operators import approx as _approx
from saleslens.operators import behaviour as _behaviour
from saleslens.operators import cleaning as _cleaning
from saleslens.operators import features as _features
from saleslens.operators import forecast as _forecast
from saleslens.operators import pages as _pages
from saleslens.operators import predictions as _predictions
from saleslens.operators import profiling as _profiling
from saleslens.operators import profit_changes as _profit_changes
from saleslens.operators import reports as _reports
from saleslens.operators import rfm as _rfm
from saleslens.operators import slices as _slices
from saleslens.operators import stats as _stats
from saleslens.plans import jobs as _jobs
from saleslens.plans.staging import cleaned_lines, customer_table, dashboard_cells, parsed_lines
from saleslens.sources.sales_table import query_sales_table
from saleslens.sources.tables import (
    read_order_lines,
    read_slice_requests,
    read_workbook_files,
    table_path,
)
from saleslens.workspace import fresh_path, lasting_path


def _output_dir(spark: SparkSession, data_dir: str, table: str, job: str) -> str:
    """Stable output folder of a job for one input table."""
    return lasting_path(spark, "outputs", job, table_path(data_dir, table))


# --- raw order lines: profiling and single cleaning steps -------------------


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling.profile_table(read_order_lines(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling.preview_rows(read_order_lines(spark, data_dir), 5)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling.missing_value_report(read_order_lines(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning.impute_median(read_order_lines(spark, data_dir))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning.impute_mode(read_order_lines(spark, data_dir))


def count_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning.count_duplicates(read_order_lines(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning.drop_duplicate_rows(read_order_lines(spark, data_dir))


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning.coerce_dates(read_order_lines(spark, data_dir))


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning.coerce_numerics(read_order_lines(spark, data_dir))


def postal_code_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning.postal_code_to_text(read_order_lines(spark, data_dir))


# --- cleaned lines: audits and derived columns -------------------------------


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling.validation_summary(cleaned_lines(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling.check_constraints(cleaned_lines(spark, data_dir))


def add_shipping_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features.add_shipping_days(parsed_lines(spark, data_dir))


def add_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features.add_revenue(parsed_lines(spark, data_dir))


def add_profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features.add_profit_margin(parsed_lines(spark, data_dir))


def add_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features.add_cost(parsed_lines(spark, data_dir))


def add_has_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features.add_has_discount(parsed_lines(spark, data_dir))


def add_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features.add_calendar_parts(parsed_lines(spark, data_dir))


def add_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features.add_order_size(parsed_lines(spark, data_dir))


def add_profit_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features.add_profit_category(parsed_lines(spark, data_dir))


# --- business reports --------------------------------------------------------


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.executive_summary(cleaned_lines(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.monthly_sales_trend(cleaned_lines(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.yoy_growth(cleaned_lines(spark, data_dir))


def yoy_growth_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.yoy_growth_by_category(cleaned_lines(spark, data_dir))


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.region_performance(cleaned_lines(spark, data_dir))


def top_states_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.top_states_by_profit(cleaned_lines(spark, data_dir), 10)


def bottom_states_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.bottom_states_by_profit(cleaned_lines(spark, data_dir), 10)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.category_performance(cleaned_lines(spark, data_dir))


def subcategory_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.subcategory_ranking(cleaned_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.top_products(cleaned_lines(spark, data_dir), 10)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.top_products_per_category(cleaned_lines(spark, data_dir), 10)


def discount_bucket_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.discount_bucket_impact(cleaned_lines(spark, data_dir))


def discount_bucket_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.discount_bucket_by_region(cleaned_lines(spark, data_dir))


def discounted_vs_full_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.discounted_vs_full_price(cleaned_lines(spark, data_dir))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.segment_performance(cleaned_lines(spark, data_dir))


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.shipping_performance(cleaned_lines(spark, data_dir))


def region_quarter_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.region_quarter_performance(cleaned_lines(spark, data_dir))


def monthly_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.monthly_trend_by_region(cleaned_lines(spark, data_dir))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.cumulative_revenue(cleaned_lines(spark, data_dir))


def worst_loss_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.worst_loss_lines(cleaned_lines(spark, data_dir), 20)


def worst_loss_lines_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.worst_loss_lines_per_region(cleaned_lines(spark, data_dir), 20)


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.rolling_revenue(cleaned_lines(spark, data_dir), 3)


# --- exploratory statistics --------------------------------------------------


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats.monthly_totals(cleaned_lines(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats.histogram(cleaned_lines(spark, data_dir))


def histogram_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats.histogram_by_category(cleaned_lines(spark, data_dir))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats.density_curve(cleaned_lines(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats.correlation_matrix(cleaned_lines(spark, data_dir))


def correlation_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats.correlation_by_region(cleaned_lines(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats.category_totals(cleaned_lines(spark, data_dir))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats.region_totals(cleaned_lines(spark, data_dir))


def sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats.sample_lines(cleaned_lines(spark, data_dir), 1000, 42)


# --- customer segmentation ---------------------------------------------------


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rfm.rfm_metrics(cleaned_lines(spark, data_dir))


def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _rfm.recency_score(_rfm.rfm_metrics(cleaned_lines(spark, data_dir)))
    return scored.select("customer_id", "recency", "r_score")


def frequency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _rfm.frequency_score(_rfm.rfm_metrics(cleaned_lines(spark, data_dir)))
    return scored.select("customer_id", "frequency", "f_score")


def monetary_score(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _rfm.monetary_score(_rfm.rfm_metrics(cleaned_lines(spark, data_dir)))
    return scored.select("customer_id", "monetary", "m_score")


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rfm.rfm_segment_counts(customer_table(spark, data_dir))


def rfm_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rfm.rfm_segment_revenue(customer_table(spark, data_dir), cleaned_lines(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rfm.approx_rfm_scores(cleaned_lines(spark, data_dir))


# --- dashboard slices ----------------------------------------------------------


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slices.filter_options(cleaned_lines(spark, data_dir))


def filter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slices.filter_sales(cleaned_lines(spark, data_dir))


def slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slices.slice_kpis(_slices.filter_sales(cleaned_lines(spark, data_dir)))


def slice_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slices.slice_monthly_sales(_slices.filter_sales(cleaned_lines(spark, data_dir)))


def slice_state_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slices.slice_state_profit(_slices.filter_sales(cleaned_lines(spark, data_dir)))


def slice_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slices.slice_category_totals(_slices.filter_sales(cleaned_lines(spark, data_dir)))


def slice_discount_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slices.slice_discount_points(_slices.filter_sales(cleaned_lines(spark, data_dir)))


def discount_profit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slices.discount_profit_trend(_slices.filter_sales(cleaned_lines(spark, data_dir)))


def slice_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slices.slice_top_products(_slices.filter_sales(cleaned_lines(spark, data_dir)), 10)


def slice_kpis_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pages.slice_kpis_per_request(read_slice_requests(spark, data_dir), dashboard_cells(spark, data_dir))


def slice_monthly_sales_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pages.slice_monthly_sales_per_request(read_slice_requests(spark, data_dir), dashboard_cells(spark, data_dir))


def slice_top_products_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pages.slice_top_products_per_request(read_slice_requests(spark, data_dir), dashboard_cells(spark, data_dir))


# --- estimates and forecast ------------------------------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx.approx_distinct_customers_by_month(cleaned_lines(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx.approx_sales_quantiles(cleaned_lines(spark, data_dir))


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx.approx_median_impute(read_order_lines(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx.approx_top_products(cleaned_lines(spark, data_dir), 10)


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast.monthly_revenue_forecast(cleaned_lines(spark, data_dir), 6)


# --- jobs ------------------------------------------------------------------------


def clean_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _output_dir(spark, data_dir, "order_lines", "clean_sales_export")
    raw = read_order_lines(spark, data_dir)
    return _jobs.clean_sales_export(spark, raw, out, cleaned_lines(spark, data_dir)).output


def workbook_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _jobs.workbook_folder_ingest(read_workbook_files(spark, data_dir))


def clean_workbooks_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _output_dir(spark, data_dir, "workbook_files", "clean_workbooks_export")
    return _jobs.clean_workbooks_export(spark, read_workbook_files(spark, data_dir), out).output


def customer_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _output_dir(spark, data_dir, "order_lines", "customer_segmentation_job")
    return _jobs.customer_segmentation_job(spark, cleaned_lines(spark, data_dir), out).output


def exploratory_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _jobs.exploratory_stats_job(cleaned_lines(spark, data_dir)).output


def sales_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    location = _output_dir(spark, data_dir, "order_lines", "sales_table")
    return _jobs.sales_table_load(spark, cleaned_lines(spark, data_dir), location).output


def sales_reports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    location = _output_dir(spark, data_dir, "order_lines", "sales_table")
    table = _jobs.sales_table_load(spark, cleaned_lines(spark, data_dir), location).output
    return _jobs.sales_reports_refresh(table).output


def cleaned_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_path(spark, "csv_roundtrip")
    return _jobs.cleaned_csv_roundtrip(spark, cleaned_lines(spark, data_dir), path)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return _behaviour.customer_retention(cleaned_lines(spark, data_dir))


def discount_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _behaviour.discount_leakage(cleaned_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return _behaviour.products_bought_together(cleaned_lines(spark, data_dir))


def slice_state_profit_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pages.slice_state_profit_per_request(read_slice_requests(spark, data_dir), dashboard_cells(spark, data_dir))


def slice_category_totals_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pages.slice_category_totals_per_request(read_slice_requests(spark, data_dir), dashboard_cells(spark, data_dir))


def discount_profit_trend_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pages.discount_profit_trend_per_request(read_slice_requests(spark, data_dir), dashboard_cells(spark, data_dir))


CUSTOMERS_PER_REGION_AND_CATEGORY_SQL = """
SELECT region, category, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers
FROM sales GROUP BY region, category
"""


def sales_table_sql(spark: SparkSession, data_dir: str,
                    statement: str = CUSTOMERS_PER_REGION_AND_CATEGORY_SQL) -> DataFrame:
    """Load the cleaned lines, then run a SQL query over the table ``sales``."""
    sales_table_load(spark, data_dir)
    return query_sales_table(spark, _output_dir(spark, data_dir, "order_lines", "sales_table"), statement)


def full_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customers of the workbooks and order lines together."""
    root = _output_dir(spark, data_dir, "order_lines", "full_sales_refresh")
    return _jobs.full_sales_refresh(
        spark, read_workbook_files(spark, data_dir), read_order_lines(spark, data_dir), root).output


def dashboard_pages_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All panels of every request's dashboard page."""
    return _pages.dashboard_pages(read_slice_requests(spark, data_dir), dashboard_cells(spark, data_dir))


def rfm_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rfm.rfm_segment_transitions(cleaned_lines(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _behaviour.product_recommendations(read_order_lines(spark, data_dir))


def profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profit_changes.profit_bridge(cleaned_lines(spark, data_dir))


def discount_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profit_changes.discount_payoff(cleaned_lines(spark, data_dir))


def revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profit_changes.revenue_revisions(_cleaning.coerce_dates(read_order_lines(spark, data_dir)))


def repurchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions.repurchase_prediction(_cleaning.coerce_dates(read_order_lines(spark, data_dir)))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions.product_demand_forecast(read_order_lines(spark, data_dir))
