"""Batch jobs and dashboard queries over a folder of tables.

Each job takes ``(spark, tables_dir)``: a session and the folder that holds
one Parquet dataset per table name (``comment_messages``,
``comment_history``, ``api_comments``, ``topic_requests``,
``topic_versions`` and the resource tables).  Jobs return a DataFrame;
jobs that maintain a stored table also write it under the session's shared
folder (see :mod:`chatterlens.session`).
"""
