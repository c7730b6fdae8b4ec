"""Equal-width histograms as tables (bin, lo_edge, hi_edge, count)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from starlens.functions.columns import bin_index


def histogram(
    values: DataFrame,
    col: str,
    bins: int,
    count_name: str = "n",
    log10: bool = False,
) -> DataFrame:
    """Count values per equal-width bin between their minimum and maximum.

    With ``log10`` the bins are of equal width in log10(value) and the edges
    are reported back on the original scale. Empty bins are omitted. The
    minimum and maximum are two scalars from one partial aggregate.
    """
    x = F.log10(col) if log10 else F.col(col)
    xs = values.select(x.alias("x")).filter(F.col("x").isNotNull())
    bounds = xs.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        schema = StructType([
            StructField("bin", IntegerType()), StructField("lo_edge", DoubleType()),
            StructField("hi_edge", DoubleType()), StructField(count_name, LongType()),
        ])
        return values.sparkSession.createDataFrame([], schema)
    w = (hi - lo) / bins
    counted = xs.select(bin_index("x", F.lit(lo), F.lit(hi), bins).alias("bin")).groupBy("bin").agg(
        F.count("*").alias(count_name))
    lo_edge = F.lit(lo) + F.col("bin") * F.lit(w)
    hi_edge = F.lit(lo) + (F.col("bin") + 1) * F.lit(w)
    if log10:
        lo_edge, hi_edge = F.pow(F.lit(10.0), lo_edge), F.pow(F.lit(10.0), hi_edge)
    return counted.select("bin", lo_edge.alias("lo_edge"), hi_edge.alias("hi_edge"), count_name)
