"""orderlake: Spark jobs that turn a delivery marketplace's raw order and
store exports into clean, layered tables and reports.

Subpackages: `functions` (column expressions reading the raw text),
`operators` (reusable DataFrame steps), `sources` (CSV, JDBC and the layered
catalog), `plans` (the jobs, each a function of a SparkSession and the folder
of landed tables) and `streaming` (Structured Streaming jobs).
"""
