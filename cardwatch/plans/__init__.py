"""Jobs over a data folder: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the tables named in ``cardwatch.sources.tables``. Jobs that
write (streams, lakes, models) write under a fresh folder in the session's
shared checkpoint folder and return what they wrote, read back.
"""
