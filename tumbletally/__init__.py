"""tumbletally: device telemetry aggregation and reconciliation on Spark.

Devices send small JSON measurements through a message hub; some arrive late,
some arrive more than once, and some never arrive. This package turns those
messages into per-device, per-category sums over 5-second event-time windows,
computes the sums the senders expect from their own logs, and reports the
windows where the two disagree. Every job is a DataFrame transformation, so the
same code serves batch replays and Structured Streaming.

Sub-packages:

- ``functions``: column expressions (message decoding and encoding, window
  labels, time conversions).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (deduplication,
  window sums, late-data policies, disorder injection, reconciliation,
  profiles, document shaping).
- ``sources``: table readers and the document collection store.
- ``streaming``: Structured Streaming jobs over a landing folder of hub
  messages.
- ``plans``: end-to-end jobs that read a folder of tables and return results.
"""

from tumbletally.session import build_session, output_root

__all__ = ["build_session", "output_root"]
