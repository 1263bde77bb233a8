"""Structured Streaming jobs over a landing folder of hub messages."""

from tumbletally.streaming.jobs import (
    dedup_stream,
    read_hub_stream,
    read_hub_streams,
    run_to_end,
    start_collection_sink,
    start_dedup,
    start_ingest,
    start_window_sums_from_ingest,
    start_window_sums,
    valid_stream,
    window_sums_stream,
)

__all__ = [
    "dedup_stream", "read_hub_stream", "start_collection_sink", "read_hub_streams", "run_to_end", "start_dedup", "start_ingest",
    "start_window_sums", "start_window_sums_from_ingest", "valid_stream", "window_sums_stream",
]
