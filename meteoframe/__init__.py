"""Spark jobs for daily weather-station observations: CSV landing and
conformance, the stored table, dashboard filters and figures, per-request
figures, map data, data-quality views, streaming and a next-day rain model."""
