"""Ingest cursor-paginated JSON event feeds into a single event table with Spark, and report on the ingestion."""
