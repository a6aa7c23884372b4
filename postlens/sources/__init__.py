"""Readers and writers: Parquet input tables, landed JSON batches, exports and the serving database."""
