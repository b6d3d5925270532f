"""Data ingestion and export: validated CSV loads, exports, and merging the order change feed."""
