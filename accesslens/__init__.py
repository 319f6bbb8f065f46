"""Access-log analytics on Spark.

Decodes web-server access-log messages (one JSON object per request) into a
typed table, archives them, derives each request's client IP from its
X-Forwarded-For header and counts requests per client in event-time windows.
The same DataFrame functions serve batch jobs over stored topics and
Structured Streaming jobs over live ones.
"""

__version__ = "0.1.0"
