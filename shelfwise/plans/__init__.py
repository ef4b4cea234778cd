"""The jobs: reports, checks and table builds.

Each job is a function of ``(spark, root, **params)`` that loads the tables under ``root`` and
returns a DataFrame.  The parts that jobs share, or that take input frames directly (for example
``inventory.repurchases_of`` or ``rtv.kpis_of``), are DataFrame-level functions beside them.
"""
