"""recordflow: batch and streaming record processing on Spark DataFrames.

The package is organised by layer:

* ``functions`` - column expressions (parsing, tokenising, digests, JSON text).
* ``operators`` - lazy ``DataFrame -> DataFrame`` transforms built from them.
* ``sources`` / ``sinks`` - readers and writers for files, databases, topics
  and search indexes.
* ``streaming`` - restartable Structured Streaming jobs.
* ``plans`` - end-to-end jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
