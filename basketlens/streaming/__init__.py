"""Structured Streaming versions of the panel jobs.

Trips and purchase lines arrive as Parquet files in a folder. Each job is a
streaming query whose progress lives in its checkpoint folder, so stopping and
starting it again resumes after the last committed micro-batch. No row is ever
dropped for arriving late: the jobs keep state per key instead of per time
window, in the state store (RocksDB when the session is built with
``basketlens.build_session``).
"""
