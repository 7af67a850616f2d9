"""Histogram and kernel density estimate of an integer column."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from patloom.operators.conform import empty_table
from patloom.schemas import INT, LONG, schema_of
from patloom.storage.scratch import materialize

BINS = 50
CURVE_POINTS = 200

# Densities below this threshold are just floating-point noise from distant kernels.
_NEGLIGIBLE_DENSITY = 1e-15

_HISTOGRAM_SCHEMA = schema_of(
    bin=INT, bin_start=DoubleType(), bin_end=DoubleType(), n=LONG
)
_CURVE_SCHEMA = schema_of(
    point=INT, x=DoubleType(), density=DoubleType(), scaled=DoubleType()
)


class Distribution:
    """Value frequencies of a column. The input is scanned once; the histogram and density both use the frequencies."""

    def __init__(self, df: DataFrame, column: str):
        self._spark = df.sparkSession
        values = df.select(F.col(column).cast("long").alias("value")).dropna()
        self.frequencies = materialize(
            values.groupBy("value").agg(F.count("*").alias("n")), "frequencies"
        )
        decimal_value = F.col("value").cast("decimal(19, 0)")
        self.low, self.high, self.size, self._total, self._squares = (
            self.frequencies.agg(
                F.min("value"),
                F.max("value"),
                F.sum("n"),
                F.sum(decimal_value * F.col("n")),
                F.sum(decimal_value * decimal_value * F.col("n")),
            ).first()
        )

    def histogram(self, bins: int = BINS) -> DataFrame:
        """Count values in equal-width bins from minimum to maximum, including empty bins. The last bin is closed.

        If all values are equal, the range is extended by 0.5 on each side.
        """
        if not self.size:
            return empty_table(self._spark, _HISTOGRAM_SCHEMA)
        span = self.high - self.low
        if span:
            start, width = float(self.low), span / bins
            bin_expr = F.least(
                F.call_function("div", (F.col("value") - self.low) * bins, F.lit(span)),
                F.lit(bins - 1),
            )
        else:
            start = self.low - 0.5
            width = 1 / bins
            bin_expr = F.lit(bins // 2)
        all_bins = self._spark.range(0, bins, numPartitions=1).select(
            F.col("id").alias("bin"), F.lit(0).alias("n")
        )
        counts = self.frequencies.select(bin_expr.alias("bin"), "n").unionByName(
            all_bins
        )
        bin_index = F.col("bin")
        return (
            counts.groupBy(bin_index.cast("int").alias("bin"))
            .agg(F.sum("n").alias("n"))
            .withColumns(
                {
                    "bin_start": start + bin_index * width,
                    "bin_end": start + (bin_index + 1) * width,
                }
            )
            .select(*_HISTOGRAM_SCHEMA.names)
        )

    def _bandwidth(self) -> float:
        """Compute the bandwidth using Scott's rule: the sample standard deviation times n^(-1/5)."""
        variance = (self.size * int(self._squares) - int(self._total) ** 2) / (
            self.size * (self.size - 1)
        )
        return math.sqrt(variance) * self.size**-0.2

    def density(self, points: int = CURVE_POINTS, bins: int = BINS) -> DataFrame:
        """Evaluate a Gaussian KDE at evenly spaced points; ``scaled`` overlays a histogram with ``bins`` bins.

        The result is empty if there are no values or all values are equal.
        """
        if not self.size or self.low == self.high:
            return empty_table(self._spark, _CURVE_SCHEMA)
        span = float(self.high - self.low)
        bandwidth = self._bandwidth()
        x = self.low + F.col("point") * span / (points - 1)
        z = (x - F.col("value")) / bandwidth
        estimate = F.sum(F.col("n") * F.exp(-z * z / 2)) / (
            self.size * bandwidth * math.sqrt(2 * math.pi)
        )
        return (
            self.frequencies.withColumn(
                "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
            )
            .groupBy("point")
            .agg(
                F.when(estimate >= _NEGLIGIBLE_DENSITY, estimate)
                .otherwise(0.0)
                .alias("density")
            )
            .select(
                "point",
                x.alias("x"),
                "density",
                (F.col("density") * (self.size * span / bins)).alias("scaled"),
            )
        )
