"""churnwise: company product-usage analytics and churn signals on Spark.

The library turns daily CRM snapshots, landed usage counts, raw usage API
responses and a large event fact table into a company-day activity table
with rolling active-user sums and churn flags, de-duplicated event rollups,
trends and data-quality findings.  Every transform is a function from
DataFrames to DataFrames; readers and writers sit at the edges.
"""

__version__ = "0.1.0"
