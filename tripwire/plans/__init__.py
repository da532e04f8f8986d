"""Named queries and jobs over a data folder of landed tables.

Every function takes a SparkSession and the folder that holds the tables
(`device_readings.parquet`, `alert_rules.parquet`, ...) and returns a
DataFrame; jobs also write their side outputs under a run folder.
"""
