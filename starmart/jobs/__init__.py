"""Runnable jobs. Each takes ``(spark, source_dir)``, where ``source_dir`` holds the raw extracts
(``src_*`` for the first load and ``src2_*`` for the next delivery), and returns a DataFrame.

Jobs that store state write under a fresh folder below the cluster's shared checkpoint folder.
"""
