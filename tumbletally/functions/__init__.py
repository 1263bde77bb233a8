"""Column expressions: message decoding and encoding, time conversions, window labels."""

from tumbletally.functions.messages import (
    decode_body,
    decode_reason,
    decoded_dt,
    decoded_values,
    encode_message,
)
from tumbletally.functions.timecols import (
    epoch_millis,
    epoch_ms_to_timestamp,
    floor_div,
    normalize_window_time,
    utc_text,
    window_end_label,
    window_end_ms,
    window_start_ms,
)

__all__ = [
    "decode_body", "decode_reason", "decoded_dt", "decoded_values", "encode_message", "epoch_millis", "epoch_ms_to_timestamp",
    "floor_div", "normalize_window_time", "utc_text", "window_end_label", "window_end_ms",
    "window_start_ms",
]
