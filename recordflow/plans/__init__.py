"""End-to-end jobs over a folder of Parquet tables.

Each job takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet``, writes whatever outputs the job is defined to
write under a fresh run folder of the shared work directory, and returns
the job's result as a DataFrame.
"""
