"""DataFrame -> DataFrame building blocks shared by the jobs.

Decoding and copies of deliveries, the first n rows per group without a hot
group in one task, ordered scans over time buckets, exact percentiles on
value counts, latency samples, and size-checked broadcasts.
"""
