"""logweave: Spark-native jobs over keyed, partitioned, append-only record logs.

The package turns raw log dumps (Kafka-style envelopes of key, value, topic,
partition, offset and timestamp) into tables: word counts, latest-value tables
with retracting aggregates, per-account balances, consumer positions and log
health reports.  Every job is a plain ``DataFrame -> DataFrame`` function that
works on batch input and, where the semantics allow, on streaming input.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming", "session"]
