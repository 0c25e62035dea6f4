"""Structured Streaming jobs: continuous once-only ingestion and the changelog merge."""

from ledgerflow.streaming.jobs import start_ingest_stream, start_changelog_stream

__all__ = ["start_ingest_stream", "start_changelog_stream"]
