"""Lending-library analytics on Spark: reports, circulation, integrity and access jobs."""
