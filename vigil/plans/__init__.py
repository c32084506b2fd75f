"""Ready-made jobs: each reads the tables of a data folder and returns one result.

Every function takes ``(spark, data_dir)`` plus keyword parameters with the
dashboard defaults, and returns a lazy DataFrame; nothing is collected.
"""
