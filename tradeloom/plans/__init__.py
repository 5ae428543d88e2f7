"""Spark jobs, organised into one package per business area, and their shared business rules.

A job takes ``(spark, data_dir)`` and keyword options, and returns its result as a DataFrame. Jobs that
persist tables accept a ``store_dir``, which defaults to a new directory in the cluster's shared storage.
"""
