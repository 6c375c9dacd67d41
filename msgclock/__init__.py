"""msgclock: latency and throughput measurement of message streams on Spark.

A producer stamps each message with a sequence number (``message_no``) and its
send time (``Time``, epoch milliseconds), encodes it as a small JSON object and
publishes it to a topic.  A consumer records its own clock (``received_ms``)
when it processes the record.  This package turns such logs -- stored as
tables or read as streams -- into per-message latency, running counts,
throughput, latency samples, audits of loss and redelivery, and text reports.

Layout:

* ``functions``  column expressions (payload decoding and encoding, log lines,
  time arithmetic).
* ``operators``  DataFrame -> DataFrame building blocks (arrival order, top-n
  per run, exact percentiles, latency samples, audits).
* ``sources``    readers and writers (stored logs, Kafka, text archives).
* ``plans``      the batch jobs, one function per report.
* ``streaming``  checkpointed Structured Streaming jobs.
"""

__version__ = "0.1.0"
