"""minutely: near-real-time sales analytics on Apache Spark.

JSON sales files land in a stage, are typed into a staging table and feed a
star schema (fact_sales, dim_product, dim_calendar) that dashboard KPIs read.
History, masking, sharing and usage reports sit beside the sales jobs.  Every
job is an ordinary Spark DataFrame / Structured Streaming program.
"""

__all__ = ["session"]
