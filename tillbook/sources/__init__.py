"""Data sources and sinks: CSV deliveries, Parquet extracts and warehouse tables."""
