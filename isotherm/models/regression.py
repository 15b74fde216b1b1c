"""Linear regression of life expectancy on a country's other indicators and its climate."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from isotherm.functions.numbers import clamp
from isotherm.operators.country_years import (
    COUNTRY_YEAR_KEY,
    join_measures_with_temperature,
)
from isotherm.plans.layers import open_dataset
from isotherm.sources.scratch import materialize

LABEL = "life_expectancy"
INDICATOR_FEATURES = ("fertility", "infant_mortality", "urban_share")

# L2 penalty: too small to bias the fit, but keeps it solvable with collinear features or few rows.
_RIDGE = 1e-12
# Scaled training values lie in [-1, 1]. Test values are clamped to this bound to keep sums finite.
_FAR_OUT = 1e150


def life_expectancy_model(
    spark: SparkSession, data_dir: str, *, last_training_year: int = 2005
) -> DataFrame:
    """Fit life expectancy by least squares through ``last_training_year`` and predict later years.

    The features are fertility, infant mortality, urban share and yearly mean temperature. Solving
    the normal equations takes one pass over the data. Returns no rows if the training set is empty.
    Each column is first scaled by its maximum absolute training value so squares cannot overflow.
    """
    dataset = open_dataset(spark, data_dir)
    indicators = dataset.table("staging.indicators")
    country = dataset.table("modeled.country")
    examples = join_measures_with_temperature(
        indicators, country, [LABEL, *INDICATOR_FEATURES]
    )
    examples = materialize(examples)
    features = [*INDICATOR_FEATURES, "avg_temp"]
    is_training = col("yr") <= last_training_year
    max_abs_exprs = [
        F.max(F.abs(clamp(col(name)))).alias(name) for name in (LABEL, *features)
    ]
    scales = examples.filter(is_training).agg(*max_abs_exprs).first()
    if scales[LABEL] is None:
        return examples.limit(0).select(
            *COUNTRY_YEAR_KEY, LABEL, col(LABEL).alias("predicted")
        )

    def scale_column(name: str) -> Column:
        return clamp(col(name) / (scales[name] or 1.0), _FAR_OUT)

    examples = examples.withColumns(
        {
            "target": scale_column(LABEL),
            **{name: scale_column(name) for name in features},
        }
    )
    examples = VectorAssembler(inputCols=features, outputCol="features").transform(
        examples
    )
    regression = LinearRegression(labelCol="target", solver="normal", regParam=_RIDGE)
    predictions = regression.fit(examples.filter(is_training)).transform(
        examples.filter(~is_training)
    )
    predicted = clamp(col("prediction") * scales[LABEL]).alias("predicted")
    return predictions.select(*COUNTRY_YEAR_KEY, LABEL, predicted)
