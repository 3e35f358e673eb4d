"""Query plans: the dashboard views, the star schema jobs, history, governance and usage reports.

Each job is a function of (spark, data_dir) that reads the stored tables under
`data_dir` and returns a DataFrame; the DataFrame-level functions beside them
take and return DataFrames so they compose with streams and tests.
"""
