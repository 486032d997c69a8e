"""Predefined `query(spark, data_dir)` functions, each with reference SQL that validates it."""
