"""Structured Streaming versions of the incremental jobs.

Every job records its progress in a checkpoint folder and writes each micro-batch
into a folder named by its batch id with mode overwrite. After a failure Spark
replays the unfinished batch with the same id and the same input, so the replay
replaces exactly what the failed attempt may have written: nothing is lost and
nothing is applied twice.
"""
