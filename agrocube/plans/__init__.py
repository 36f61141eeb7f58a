"""End-to-end jobs and reports.

Each module holds pure builders (DataFrame in, DataFrame out) and ``*_job``
functions taking ``(spark, data_dir)`` that read the input tables from
``data_dir``, run the builder and, where the job stores a table, write it
below the session's shared folder and return the stored table.
"""
