"""``DataFrame -> DataFrame`` building blocks.

- ``messages``: typed decoding of hub messages, validity, quarantine, copies.
- ``windows``: deduplication and tumbling-window sums with late-data policies.
- ``disorder``: send logs with late messages and resends built from tables.
- ``truth``: the sender's expected sums by device time and send time.
- ``reconcile``: comparisons of downstream sums with truth.
- ``documents``: result document shapes, kinds and collection maintenance.
- ``profiles``: per-device and per-partition statistics of the stream.
"""
