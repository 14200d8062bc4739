"""Jobs: each function takes (spark, root) and returns the job's result DataFrame.

``root`` is the folder holding the landed tables, one ``<name>.parquet`` each.
These are the entry points a scheduler or a notebook calls.
"""
