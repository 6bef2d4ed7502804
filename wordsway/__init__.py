"""Explainable binary text classification on Apache Spark."""
