"""Readers and writers: declared table schemas, subscriptions, stored logs, text sinks, Kafka."""
