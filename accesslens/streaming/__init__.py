"""The count and archive jobs as Structured Streaming queries."""
