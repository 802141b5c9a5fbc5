"""Analytics on stored readings: daily reports, time series, spatial analysis and approximate aggregates."""
