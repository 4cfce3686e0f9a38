"""Warehouse jobs, grouped by subject area.

Each subpackage exports jobs with the signature ``job(spark, folder, **options) -> DataFrame``.
``folder`` is a warehouse root or a plain directory of ``NAME.parquet`` tables. The underlying
transformations are defined alongside the jobs and take DataFrames or an open warehouse.
"""
