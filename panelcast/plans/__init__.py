"""Named jobs: each reads the tables under a root folder and composes operators.

Every job has the signature `job(spark, root, **params) -> DataFrame`, where
`root` is a folder holding the input tables as `<name>.parquet`.
"""
