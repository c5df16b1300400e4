"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

Queries that also write files, quarantine tables or models accept ``output``, a folder that must not
already contain them. It defaults to a new folder under ``spark.checkpoint.dir``.
"""
