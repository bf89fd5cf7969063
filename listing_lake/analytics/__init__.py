"""Reports on the current market, market history, data quality and data collection cost."""
