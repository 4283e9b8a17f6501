"""Model-based imputation: fill a measure from a regression on other columns.

The model is a Spark ML pipeline (string indexing and one-hot encoding of the
categorical features, a vector assembler, and a linear regression), so
fitting is a distributed aggregation over the rows that have the target and
prediction is a per-row expression. Positive, heavy-tailed measures are
modelled on the log scale. Rows the model cannot score (a feature missing or
not positive) fall back to the target's exact median.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_medians


def _log_or_null(c: str) -> Column:
    return F.when(F.col(c) > 0, F.log(F.col(c)))


def fit_log_linear(
    df: DataFrame, target: str, log_features: list[str], numeric: list[str], categorical: list[str],
    reg_param: float = 1e-3,
) -> PipelineModel:
    """Fit ``log(target) ~ log(log_features) + numeric + one-hot(categorical)``."""
    prepared = _prepare(df, target, log_features, numeric, categorical)
    train = prepared.where(F.col("_label").isNotNull() & F.col("_complete"))
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=f"_cat_{c}", outputCol=f"_idx_{c}", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"_idx_{c}", outputCol=f"_vec_{c}", handleInvalid="keep"))
        encoded.append(f"_vec_{c}")
    inputs = [f"_log_{c}" for c in log_features] + [f"_num_{c}" for c in numeric] + encoded
    stages.append(VectorAssembler(inputCols=inputs, outputCol="_features"))
    stages.append(LinearRegression(featuresCol="_features", labelCol="_label",
                                   predictionCol="_prediction", regParam=reg_param))
    return Pipeline(stages=stages).fit(train)


def _prepare(df: DataFrame, target: str, log_features, numeric, categorical) -> DataFrame:
    complete = F.lit(True)
    cols = {"_label": _log_or_null(target)}
    for c in log_features:
        cols[f"_log_{c}"] = _log_or_null(c)
        complete = complete & F.col(c).isNotNull() & (F.col(c) > 0)
    for c in numeric:
        cols[f"_num_{c}"] = F.col(c).cast("double")
        complete = complete & F.col(c).isNotNull()
    for c in categorical:
        cols[f"_cat_{c}"] = F.coalesce(F.col(c).cast("string"), F.lit("(missing)"))
    cols["_complete"] = complete
    return df.withColumns(cols)


def impute_with_model(
    df: DataFrame, target: str, log_features: list[str], numeric: list[str], categorical: list[str],
    model: PipelineModel | None = None,
) -> DataFrame:
    """Fill nulls of ``target`` from the model; adds ``{target}_source``.

    ``{target}_source`` is ``reported`` for present values, ``model`` for
    predicted ones and ``median`` where the model cannot score the row.
    Present values never change.
    """
    model = model or fit_log_linear(df, target, log_features, numeric, categorical)
    median = exact_medians(df, [target])[target]
    prepared = _prepare(df, target, log_features, numeric, categorical)
    # Only complete rows are scored; the rest are passed through and unioned back.
    scored = model.transform(prepared.where(F.col("_complete")))
    unscored = prepared.where(~F.col("_complete")).withColumn("_prediction", F.lit(None).cast("double"))
    both = scored.select(*df.columns, "_prediction").unionByName(
        unscored.select(*df.columns, "_prediction")
    )
    predicted = F.exp(F.col("_prediction"))
    return both.select(
        *[c for c in df.columns if c != target],
        F.coalesce(F.col(target), predicted, F.lit(median).cast("double")).alias(target),
        F.when(F.col(target).isNotNull(), F.lit("reported"))
        .when(F.col("_prediction").isNotNull(), F.lit("model"))
        .otherwise(F.lit("median")).alias(f"{target}_source"),
    ).select(*df.columns, f"{target}_source")
