"""Whole jobs: read raw tables under a base folder, run the operators, write the products.

Each public function takes ``(spark, base)`` — ``base`` is a folder of Parquet
tables named ``<table>.parquet`` — plus keyword parameters, and returns its
result as a DataFrame. Jobs that write an output do so under a new folder
beneath the shared checkpoint folder (or the ``out`` argument) and return
the table read back from their own write.
"""
