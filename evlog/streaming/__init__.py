"""Structured Streaming jobs that keep the derived tables up to date.

Every job reads its source table as a file stream with the declared schema and
keeps its progress (and any state) in a checkpoint folder, so a stopped job
restarts where it left off without losing or repeating rows.  Each `start_*`
function returns the running StreamingQuery; each job function of the
(spark, data_dir) form drains what is available (trigger availableNow) into a
fresh folder under the session's checkpoint root and returns the table.
"""
