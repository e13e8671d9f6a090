"""DataFrame transformations and reports.

Large sets of column expressions are built once and cached: each ``Column`` takes several JVM
calls, and a streaming query would otherwise make thousands of them in every micro-batch.
"""
