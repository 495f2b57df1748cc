"""Structured Streaming jobs over day files of the activity log.

Each job reads a landing folder of JSON-lines day files (``file_date=<day>/`` folders)
with a declared schema, keeps its progress in a checkpoint so a restart resumes where
it stopped, and bounds its state with an event-time watermark. ``run_available``
processes what has landed and stops, so a scheduler can run the jobs periodically.
"""
