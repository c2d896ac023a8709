"""Catalogue of the named jobs, for the command line.

Each job takes (spark, folder of Parquet tables) and returns a DataFrame.
"""

from __future__ import annotations

from tillsight.plans import analysis, forecasting, ingest, reports, streams, warehouse

JOBS = {
    # Sales rows and breakdowns
    "enriched_sales": analysis.enriched_sales,
    "store_performance": analysis.store_performance,
    "category_performance": analysis.category_performance,
    "sales_kpis": analysis.sales_kpis,
    "describe_numeric": analysis.describe_numeric,
    "daily_sales": analysis.daily_sales,
    "daily_extremes": analysis.daily_extremes,
    "hourly_traffic": analysis.hourly_traffic,
    "weekday_revenue": analysis.weekday_revenue,
    "store_distribution": analysis.store_distribution,
    "price_histogram": analysis.price_histogram,
    "store_amount_histogram": analysis.store_amount_histogram,
    "store_category_contingency": analysis.store_category_contingency,
    "hourly_store_pivot": analysis.hourly_store_pivot,
    "store_daily_revenue": analysis.store_daily_revenue,
    "store_daily_average": analysis.store_daily_average,
    "top_products": analysis.top_products,
    "revenue_share": analysis.revenue_share,
    "store_revenue_gap": analysis.store_revenue_gap,
    "store_peak_hour": analysis.store_peak_hour,
    "peak_hour_share_by_store": analysis.peak_hour_share_by_store,
    "product_daily_sales": analysis.product_daily_sales,
    "monthly_store_category_revenue": analysis.monthly_store_category_revenue,
    "weekday_hour_traffic": analysis.weekday_hour_traffic,
    "store_weekly_revenue": analysis.store_weekly_revenue,
    "product_price_mix": analysis.product_price_mix,
    "revenue_change_drivers": analysis.revenue_change_drivers,
    "price_change_impact": analysis.price_change_impact,
    "calendar_columns": analysis.calendar_columns,
    "approx_distinct_products_by_store": analysis.approx_distinct_products_by_store,
    "approx_amount_quantiles_by_store": analysis.approx_amount_quantiles_by_store,
    "approx_heavy_products": analysis.approx_heavy_products,
    # Significance tests
    "correlation_matrix": analysis.correlation_matrix,
    "anova_by_store": analysis.anova_by_store,
    "ttest_vs_baseline_store": analysis.ttest_vs_baseline_store,
    "chi_square_store_category": analysis.chi_square_store_category,
    "peak_vs_offpeak": analysis.peak_vs_offpeak,
    "store_pairwise_ttests": analysis.store_pairwise_ttests,
    "weekday_vs_weekend": analysis.weekday_vs_weekend,
    # Trends, models and forecasts
    "moving_average_7": forecasting.moving_average_7,
    "moving_average_14": forecasting.moving_average_14,
    "store_moving_average_7": forecasting.store_moving_average_7,
    "chronological_split": forecasting.chronological_split,
    "linear_trend": forecasting.linear_trend,
    "trend_summary": forecasting.trend_summary,
    "store_linear_trend": forecasting.store_linear_trend,
    "calendar_features": forecasting.calendar_features,
    "fit_revenue_model": forecasting.fit_revenue_model,
    "store_revenue_model": forecasting.store_revenue_model,
    "backtest": forecasting.backtest,
    "regression_metrics": forecasting.regression_metrics,
    "store_backtest_metrics": forecasting.store_backtest_metrics,
    "feature_importance": forecasting.feature_importance,
    "forecast_revenue": forecasting.forecast_revenue,
    "forecast_summary": forecasting.forecast_summary,
    "store_revenue_forecast": forecasting.store_revenue_forecast,
    "store_category_forecast": forecasting.store_category_forecast,
    "store_forecast": forecasting.store_forecast,
    "forecast_method_backtest": forecasting.forecast_method_backtest,
    # Ingest and data quality
    "ingest_pos_exports": ingest.ingest_pos_exports,
    "ingestion_report": ingest.ingestion_report_job,
    "quarantine_pos_lines": ingest.quarantine_pos_lines,
    "clean_pos_lines": ingest.clean_pos_lines,
    "label_history": ingest.label_history,
    "ingest_pos_workbooks": ingest.ingest_pos_workbooks,
    "store_dimension": ingest.store_dimension_job,
    "product_dimension": ingest.product_dimension_job,
    "transaction_fact": ingest.transaction_fact_job,
    "table_counts": ingest.table_counts_job,
    "dimension_conflicts": ingest.dimension_conflicts,
    "late_pos_lines": ingest.late_pos_lines,
    "charged_vs_mean_price_revenue": ingest.charged_vs_mean_price_revenue,
    "table_shape": ingest.table_shape,
    "date_range": ingest.date_range,
    "distinct_counts": ingest.distinct_counts,
    "missing_counts": ingest.missing_counts,
    "duplicate_keys": ingest.duplicate_keys,
    "negative_counts": ingest.negative_counts,
    "orphan_keys": ingest.orphan_keys,
    # Reports
    "sales_insights_report": reports.sales_insights_report,
    "sales_headlines": reports.sales_headlines,
    "significance_report": reports.significance_report,
    "forecast_report": reports.forecast_report,
    "store_forecast_report": reports.store_forecast_report,
    "revenue_alerts": reports.revenue_alerts,
    "staffing_plan": reports.staffing_plan,
    "weekly_trading_report": reports.weekly_trading_report,
    "restated_days_report": warehouse.restated_days_report,
    # Streaming
    "stream_pos_ingest": streams.stream_pos_ingest,
    "stream_store_daily_revenue": streams.stream_store_daily_revenue,
    "stream_quarantine_pos_lines": streams.stream_quarantine_pos_lines,
}
