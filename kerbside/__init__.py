"""kerbside: configuration-driven road-traffic pipelines on Apache Spark.

The library turns raw traffic feeds (vehicle passages, five-minute counts,
journey times and their message topics) into cleaned streams and dashboard
reports.  Every job is a DataFrame plan: the same functions run as batch jobs
over tables and as Structured Streaming queries over topics.
"""

__version__ = "0.1.0"
