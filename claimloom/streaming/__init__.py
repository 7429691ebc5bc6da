"""Structured Streaming jobs.

Each job is a function that returns a ``StreamJob``. Call its ``run_available`` to process the
available data and stop, or ``start`` to run it continuously.

No job uses a watermark, because claims that arrive days late must still be counted. State that
grows with claim volume is persisted in tables, and Spark's state store only holds rows per source
and hour. Every job gives the same result for any arrival order and after any restart.
"""
