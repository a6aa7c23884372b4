"""postlens: Spark jobs for a social image-post (meme) collection and ranking service.

The package turns landed post envelopes, raw collector pulls, text-recognition
responses and serving-API submissions into typed tables: per-source virality
centiles, text-topic clusters with names, the enriched export, the serving
tables and the tables behind the feed and the dashboard.

Every job is a function from DataFrames (or a folder of Parquet tables) to a
DataFrame, so Catalyst plans the whole chain and nothing passes through the
Spark driver except fitted models and a handful of scalars.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
