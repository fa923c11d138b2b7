"""Command-line runner: ``python -m starmart QUERY DATA_DIR [--out PATH] [--format parquet|csv|json|show]``.

Runs one named query over the tables in DATA_DIR and writes its result to
``--out`` (replacing it) or prints the first rows. ``--conf key=value`` adds
Spark settings; set ``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from starmart.plans import analysis, curation, dimensions, monitoring, quality, reports, star

# Every query of the library by name; each takes (spark, data_dir).
CATALOG = {
    "curate_sales_batch": curation.curate_sales_batch,
    "curate_sales_daily": curation.curate_sales_daily,
    "upsert_fact_by_sale": curation.upsert_fact_by_sale,
    "rebuild_fact_months": curation.rebuild_fact_months,
    "ingest_day": curation.ingest_day,
    "backfill_raw_zone": curation.backfill_raw_zone,
    "historical_backfill": curation.historical_backfill,
    "curated_sales_for_day": curation.curated_sales_for_day,
    "sales_for_date": curation.sales_for_date,
    "daily_payloads": curation.daily_payloads,
    "load_dimensions": dimensions.load_dimensions,
    "publish_star_schema": star.publish_star_schema,
    "revenue_as_known": analysis.revenue_as_known,
    "product_affinity": analysis.product_affinity,
    "price_outliers": analysis.price_outliers,
    "customer_rfm_scores": analysis.customer_rfm_scores,
    "forecast_product_demand": analysis.forecast_product_demand,
    "bundle_dimensions": dimensions.bundle_dimensions,
    "split_dimension_bundle": dimensions.split_dimension_bundle,
    "csv_dimension_roundtrip": dimensions.csv_dimension_roundtrip,
    "stamp_processed": quality.stamp_processed,
    "parse_date_key": quality.parse_date_key,
    "with_total_amount": quality.with_total_amount,
    "check_total_amount": quality.check_total_amount,
    "quarantine_bad_rows": quality.quarantine_bad_rows,
    "null_profile": quality.null_profile,
    "dimension_checks": quality.dimension_checks,
    "orphan_keys": quality.orphan_keys,
    "duplicate_rows": quality.duplicate_rows,
    "conflicting_relandings": quality.conflicting_relandings,
    "late_arrivals": quality.late_arrivals,
    "dedup_orders": reports.dedup_orders_query,
    "dedup_orders_by_day": reports.dedup_orders_by_day,
    "dedup_scope_divergence": reports.dedup_scope_divergence,
    "order_summary": reports.order_summary,
    "date_spine": reports.date_spine,
    "build_dim_date": reports.build_dim_date,
    "invalid_date_keys": reports.invalid_date_keys,
    "star_join": reports.star_join,
    "monthly_control_totals": reports.monthly_control_totals,
    "revenue_margin_by_month_subcategory": reports.revenue_margin_by_month_subcategory,
    "revenue_by_store_country": reports.revenue_by_store_country,
    "revenue_by_customer_segment": reports.revenue_by_customer_segment,
    "payment_device_mix": reports.payment_device_mix,
    "top_products_by_revenue": reports.top_products_by_revenue,
    "top_stores_by_month": reports.top_stores_by_month,
    "daily_revenue_running": reports.daily_revenue_running,
    "customer_purchase_span": reports.customer_purchase_span,
    "basket_size_histogram": reports.basket_size_histogram,
    "cross_border_sales": reports.cross_border_sales,
    "brand_share_by_quarter": reports.brand_share_by_quarter,
    "discount_band_revenue": reports.discount_band_revenue,
    "repeat_customers": reports.repeat_customers,
    "store_rank_in_country": reports.store_rank_in_country,
    "monthly_active_customers": reports.monthly_active_customers,
    "weekday_weekend_revenue": reports.weekday_weekend_revenue,
    "revenue_rollup": reports.revenue_rollup,
    "payment_month_pivot": reports.payment_month_pivot,
    "store_daily_revenue": reports.store_daily_revenue,
    "approx_distinct_customers_by_month": reports.approx_distinct_customers_by_month,
    "approx_order_value_quantiles": reports.approx_order_value_quantiles,
    "approx_top_products": reports.approx_top_products,
    "fact_raw_reconciliation": monitoring.fact_raw_reconciliation,
    "landing_delay": monitoring.landing_delay,
    "late_arrival_profile": monitoring.late_arrival_profile,
    "curate_notified_landings": curation.curate_notified_landings,
    "customer_cohort_retention": reports.customer_cohort_retention,
    "store_daily_anomalies": reports.store_daily_anomalies,
    "fact_file_stats": monitoring.fact_file_stats,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starmart", description="Run one starmart query.")
    parser.add_argument("query", choices=sorted(CATALOG))
    parser.add_argument("data_dir", help="folder holding raw_sales.parquet, dim_product.parquet, ...")
    parser.add_argument("--out", help="where to write the result; printed when absent")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "show"])
    parser.add_argument("--master", help="Spark master, e.g. local[8]; the cluster's default when absent")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    from starmart.session import build_session

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"starmart-{args.query}", master=args.master, conf=conf)
    df = CATALOG[args.query](spark, args.data_dir)
    if args.out and args.format != "show":
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        df.show(50, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
