"""panelcast: demand-forecasting analytics on Spark.

DataFrame-in, DataFrame-out operators that take a large panel of retail
sales series (one row per series and period) through cleaning, weekly
resampling, gap filling, calendar and hierarchy enrichment, data-quality
checks, per-series profiling and segmentation, baseline forecasting with
rolling-origin backtests, accuracy metrics, error diagnostics and
prediction-interval audits.

Layout:
  functions/  column expressions shared by every operator (week labels,
              null-safe ratios, sample moments, exact k-selection)
  sources/    table reads, atomic stage tables, CSV round trips, feed parsing
  operators/  the transformations, grouped by workflow stage
  plans/      named jobs that read a table folder and compose operators
  streaming/  incremental ingestion of store feed deliveries
"""

__version__ = "0.1.0"
