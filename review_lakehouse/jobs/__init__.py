"""Batch jobs for the lakehouse: the end-to-end pipeline, upserts, table maintenance and exports."""
