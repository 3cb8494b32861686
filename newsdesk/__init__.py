"""newsdesk: a PySpark engine that ingests news feeds and message streams, archives
them, enriches each article with a summary and a topic label, and routes articles in
critical categories (banking, terrorism) to action queues.

Every job is a DataFrame transform that runs on executors; the same transforms serve
batch jobs and Structured Streaming queries.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
