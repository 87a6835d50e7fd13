"""Taxable retail sales reporting on Spark.

Turns fetched report pages and landed text slices into typed sales facts,
rolls them up by geography, industry and period with state totals, and
reshapes the rollups into wide matrices and stacked chart series.  Every
operator is a plain function over DataFrames (or Columns) built from Spark's
own functions, so the optimizer sees the whole plan.
"""

__version__ = "0.1.0"
