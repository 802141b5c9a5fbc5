"""Spark pipeline that turns polled weather and air-quality API data into validated daily summaries.

Raw API responses land in Bronze, are cleaned and deduplicated to one row per reading in Silver, pass a
quality gate, and are aggregated per city and day in Gold. See the README for the package layout.
"""
