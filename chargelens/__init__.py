"""Cleaning, loading and analysis of electric-vehicle charging networks on Spark.

* ``functions``: column expressions (tariffs, coercions, categories, geometry).
* ``operators``: DataFrame transformations and reports.
* ``sources``: readers, writers and the transactional output store.
* ``streaming``: incremental jobs over landed responses and the poll feed.
* ``plans``: predefined jobs and reports over a directory of tables.
"""

__version__ = "0.2.0"
