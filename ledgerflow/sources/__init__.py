"""Readers for the log and the consumer-state tables."""

from ledgerflow.sources.tables import (
    read_table, read_log, read_log_checked, stream_log, read_kafka_envelope, path_exists, list_children,
)
