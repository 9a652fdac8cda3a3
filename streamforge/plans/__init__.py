"""End-to-end jobs.

Each job reads the tables of a folder holding ``<name>.parquet`` tables, runs
its sources, operators and sinks, and returns a DataFrame with its result.
Streaming jobs drain their input with an ``availableNow`` trigger into a sink
folder under ``work_dir`` (a fresh folder under the session's checkpoint root
when not given) and return that folder read back.
"""
