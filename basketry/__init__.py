"""basketry: customer analytics on Spark.

From a table of invoice lines the library cleans transactions, builds
per-customer recency / frequency / spend, product-mix and geography
features, forecasts six-month lifetime value with the BG/NBD and
Gamma-Gamma models, segments customers with k-means, Ward and Gaussian
mixture clustering, and produces the KPI, segment and distribution
tables behind a dashboard and static reports.

Every operator is a lazy ``DataFrame -> DataFrame`` function or a small
driver loop over Spark aggregates; nothing whole is pulled to the driver.

Sub-packages
------------
``sources``    readers and writers (Parquet tables, segment CSV export, workbooks)
``functions``  Column expressions (cleaning rules, categories, day arithmetic, CLV formulas)
``operators``  relational and model operators (cleaning, features, lifetime value,
               clustering, reports, profiling)
``plans``      end-to-end jobs taking ``(spark, tables_dir)``
``streaming``  continuous cleaning and incremental maintenance of customer tables
"""

__version__ = "0.1.0"
