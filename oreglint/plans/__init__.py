"""Jobs: compositions of operators over the landed tables in one data folder.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame; jobs that
must persist state (tables, models, checkpoints) write under the session's
shared folder.
"""
