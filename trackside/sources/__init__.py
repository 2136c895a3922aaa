"""Data sources and sinks: feeds, topics, Parquet tables and relational databases."""
