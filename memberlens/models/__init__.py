"""Spark ML models over member activity."""
