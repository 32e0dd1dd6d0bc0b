"""tessera: analyses of movie ratings, hotel-review text, shop orders and camera frames on Spark.

Every analysis is a plain function from DataFrames to a DataFrame, so Catalyst plans the
whole query: filters reach the Parquet scan, aggregations run map-side before each shuffle
and joins are chosen by size at run time (AQE).  ``tessera.jobs`` binds the analyses to a
folder of Parquet tables; ``tessera.streaming`` runs the incremental variants with
checkpoints.
"""

__version__ = "0.1.0"
