"""starcube: a Spark-native OLAP engine for star schemas.

Describe a fact table with its dimensions and measures once as a
:class:`~starcube.operators.cube.Cube`, then roll up, drill down, slice,
dice and pivot it; every result is a lazy Spark DataFrame. The
``starcube.plans`` package holds the hospital encounter warehouse built on
it: load and audit jobs, views, and ready-made reports.
"""

__version__ = "0.1.0"
