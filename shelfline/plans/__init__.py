"""End-to-end jobs: topic to serving table, request ingest, catalog replays and validation runs."""
