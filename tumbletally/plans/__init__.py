"""End-to-end jobs: each reads a folder of tables and returns a DataFrame.

- ``hub``: window sums, policies and profiles over the hub messages.
- ``sender``: send logs, truth, disorder injection and publishing.
- ``reconciliation``: the send log set against the hub messages.
- ``documents``: reports, checks and maintenance of a document collection.
- ``streams``: the streaming jobs run over the hub table.
"""
