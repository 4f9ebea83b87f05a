"""Incremental loads that process only the files that arrived since the last run.

Each job tracks its progress in a checkpoint alongside its table. By default it processes the
available files and stops, which suits a scheduler; given a trigger interval, it keeps running.
In both modes, a restart neither loses nor duplicates data.
"""
