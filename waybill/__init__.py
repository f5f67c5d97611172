"""Relational analytics and table maintenance for sales and bus-transport data, on Spark.

The package is organised by what the code does:

* ``sources``    declared schemas, table readers and the raw-file loaders;
* ``functions``  column expressions (money, names, durations, formats);
* ``operators``  table-level building blocks (changes, integrity rules,
                 referential actions, versioning, modelling, graphs);
* ``plans``      the named reports and jobs, each a function ``(spark, base_dir)``;
* ``streaming``  incremental jobs built on Structured Streaming.

Every job is a chain of DataFrame transformations; Spark plans and runs it.
"""

__version__ = "0.1.0"
