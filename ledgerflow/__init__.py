"""ledgerflow: once-only batch and streaming ingestion of offset-addressed logs on Spark.

The library works on DataFrames with the columns of a Kafka batch read
(``topic, partition, offset, key, value, timestamp, timestamp_type, headers``)
and on the consumer-side state that once-only ingestion keeps: committed
offsets per group and partition, commit requests, and a ledger of half-open
offset ranges ``[from_offset, until_offset)`` with a status per range.

Sub-packages:

* ``sources``   -- reading the log and state tables, declared schemas.
* ``functions`` -- column expressions: UTF-8 repair, payload parsing, byte sizes.
* ``operators`` -- DataFrame-to-DataFrame operators over the log, offsets and ledger.
* ``plans``     -- jobs that read tables from a folder, run operators and write state.
* ``streaming`` -- Structured Streaming jobs for continuous ingestion and changelog merge.
"""

__version__ = "0.1.0"
