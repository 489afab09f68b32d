"""Jobs over a warehouse folder.

Each job takes a session and the folder that holds the stored tables, reads
what it needs, and returns its result as a DataFrame. Jobs that write
(landing, appends, report views, quarantine) write under the paths they are
given, or under a new folder in the shared work root named by
``spark.checkpoint.dir``.
"""
