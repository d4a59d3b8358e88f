"""Relational and model operators: ``DataFrame -> DataFrame`` functions and Spark-driven fits."""
