"""Sentiment and topic analytics for social-media comment feeds, built on Spark.

The package turns a feed of JSON comment messages into enriched comment rows
(event time, sentiment score, key phrases, country), labels them with
user-defined topics, keeps time-keyed summary tables, rebuilds those tables
when the topic dictionary changes, and answers dashboard queries over them.
Every step is a DataFrame transformation, shared by batch jobs and
Structured Streaming jobs.

Subpackages:

* ``sources``   - readers for the feed, stored tables and topic dictionaries
* ``functions`` - column expressions (classes, timestamps, ids, phrase lists)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - batch jobs and dashboard queries over a folder of tables
* ``streaming`` - live jobs on Structured Streaming
"""

__version__ = "0.1.0"
