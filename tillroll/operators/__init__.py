"""``DataFrame -> DataFrame`` transformations that chain with ``DataFrame.transform``.

Cross-row transformations take a ``scope``: key columns, such as a workbook id, that partition
the input into independent runs. Comparisons, joins and aggregations never cross scopes, so one
Spark job can process any number of runs in parallel.
"""
