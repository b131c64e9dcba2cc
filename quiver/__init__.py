"""quiver: keyed embedding collections, metadata filters and nearest-neighbour search on Spark.

Every operator takes and returns DataFrames. Collections are ordinary Parquet tables of
``key``, ``vector`` (array<float>), ``metadata_json`` and typed metadata columns; indexes are
ordinary tables too (centroids, codebooks, codes, graphs), built and queried by Spark jobs.
"""

__version__ = "0.1.0"
