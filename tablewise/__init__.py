"""tablewise: assess, clean and merge large tables with Spark.

Profiles every column of a DataFrame exactly, scores and grades the table
under a configurable policy, lists its issues, cleans it in fitted steps and
merges several sources into a golden record.  See README.md.
"""

__version__ = "0.1.0"
