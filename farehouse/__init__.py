"""Farehouse: a PySpark data lake for taxi trips, with bronze, silver and gold layers."""
