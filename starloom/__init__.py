"""starloom: keep a sales star schema current from changing operational tables.

Changed rows are captured into append-only change logs; the latest version of
each record is resolved from them; denormalised dimensions are refreshed when
either side of their join changes; the sales fact gains one row per order
version; and ranking and revenue reports read the result. Every step is a
Spark DataFrame plan, in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
