"""High-level query entry points.

Each takes a Spark session and a folder with one ``<table>.parquet`` per input, and returns a
DataFrame. Queries that persist results also take ``output_dir``, which defaults to a new folder
under ``spark.checkpoint.dir``. ``definitions`` provides reference SQL for most queries.

To query the credits or call log stored by a run, pass ``[run_folder, data_folder]``.
"""
