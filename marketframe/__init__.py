"""marketframe: equity market data jobs on Spark.

Jobs live in :mod:`marketframe.plans` (batch) and
:mod:`marketframe.streaming`; run one from the command line with
``python -m marketframe <job> <data_dir>``.
"""

__version__ = "0.3.0"
