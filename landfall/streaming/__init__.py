"""Structured Streaming versions of the analyses.

Running aggregates keep their state in Spark's checkpointed state store and
publish each micro-batch's changed rows; appended typed records use the file
sink, whose commit log makes output exactly-once across restarts. A running
result can be compacted into a snapshot so reads skip older batches.
"""
