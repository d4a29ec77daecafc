"""vitalflow: Spark DataFrame operators for irregular clinical observations.

Raw intensive-care events move through three layers: a long bronze table
loaded incrementally, a standardised silver table with unit conversion and
outlier flags, and gold tables of pivoted, windowed, imputed, derived and
scored frames.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark's own DataFrame and SQL primitives.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
