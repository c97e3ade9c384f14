"""shelfwise: retail and ERP reporting on Spark.

Each report is a function from input DataFrames (the nested ERP extracts) and
a :class:`~shelfwise.params.Params` to a lazy DataFrame built only from Spark's
own operators. Refresh jobs in :mod:`shelfwise.plans` compose the reports of
one dashboard and write them as tables.
"""

from shelfwise.params import Params

__all__ = ["Params"]
