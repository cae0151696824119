"""Ready-made jobs, one module per business area.

Each module holds the typed loader of its raw tables, the transformations as functions of
DataFrames, and jobs of ``(spark, base_dir)`` that read the raw tables from ``base_dir``.
Where a job's result can be stated in SQL, the module also holds that SQL as a constant
(``*_SQL``) over views named like the raw tables; the tests compare the job against it.
"""
