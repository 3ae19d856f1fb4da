"""Feature preparation as ``pyspark.ml`` stages: log transform and z-scoring.

Both stages work on plain double columns and persist with the standard ML
writers, so a fitted pipeline can be saved and applied to new rows.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LogOffset(Transformer, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replace chosen columns by ln(x + offset), natural base.

    Columns in ``inputCols`` are written to the matching ``outputCols``; a
    value at or below -offset gives null, which the scaler then rejects.
    """

    offset = Param(Params._dummy(), "offset", "added before the logarithm", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, offset=1.0):
        super().__init__()
        self._setDefault(offset=1.0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        offset = self.getOrDefault(self.offset)
        return dataset.withColumns(
            {
                out: F.ln(F.col(src).cast("double") + F.lit(offset))
                for src, out in zip(self.getInputCols(), self.getOutputCols())
            }
        )


class _ZScoreParams(HasInputCols, HasOutputCols):
    pass


class ZScore(Estimator, _ZScoreParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learn each column's mean and sample standard deviation; map x to (x - mean) / sd.

    A constant column maps to 0. Fitting fails, naming the column, when a
    value is null, NaN or infinite.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ZScoreModel":
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(c).cast("double")
            aggs += [
                F.avg(x).alias(f"m{i}"),
                F.stddev_samp(x).alias(f"s{i}"),
                F.count_if(x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf))).alias(f"bad{i}"),
            ]
        row = dataset.agg(*aggs).first()
        bad = [c for i, c in enumerate(cols) if row[f"bad{i}"]]
        if bad:
            raise ValueError(f"features with null or non-finite values: {bad}")
        means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
        sds = [float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(len(cols))]
        model = ZScoreModel(inputCols=cols, outputCols=self.getOutputCols(), means=means, stds=sds)
        return self._copyValues(model)


class ZScoreModel(Model, _ZScoreParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted z-scoring: stores the means and standard deviations."""

    means = Param(Params._dummy(), "means", "column means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "column sample standard deviations", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means, sds = self.getOrDefault(self.means), self.getOrDefault(self.stds)
        out = {}
        for src, dst, m, s in zip(self.getInputCols(), self.getOutputCols(), means, sds):
            x = F.col(src).cast("double")
            out[dst] = (x - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0) * x
        return dataset.withColumns(out)
