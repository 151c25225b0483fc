"""Learning helpers built on Spark MLlib: feature assembly, regression with a
time-based split, and clustering of profile vectors.

Training and scoring run as distributed Spark jobs; rows never reach the
driver. Seeds are fixed so the same input and settings give the same model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42


def feature_pipeline(numeric: Sequence[str], categorical: Sequence[str]) -> list:
    """Stages turning numeric and categorical columns into one ``features`` vector.

    Categorical columns are indexed (unseen values get their own index) and
    one-hot encoded; NULL numeric values must be filled by the caller.
    """
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__vec",
                                    handleInvalid="keep"))
        encoded.append(f"{c}__vec")
    stages.append(VectorAssembler(inputCols=[*numeric, *encoded], outputCol="features",
                                  handleInvalid="keep"))
    return stages


def fit_predict(train: DataFrame, score: DataFrame, label: str, numeric: Sequence[str],
                categorical: Sequence[str], id_col: str, prediction: str,
                model: str = "gbt", max_iter: int = 40, max_depth: int = 6) -> DataFrame:
    """Fit a regression on ``train`` and predict ``label`` for every row of ``score``.

    ``model`` is ``linear`` (least squares, solved in one pass over the
    data), ``huber`` (linear with a loss that grows only linearly for large
    errors, so heavy-tailed labels pull the fit less) or ``gbt``
    (gradient-boosted trees). Returns ``(id_col, prediction)``.
    """
    if model == "linear":
        estimator = LinearRegression(featuresCol="features", labelCol=label,
                                     predictionCol="_prediction", solver="normal", regParam=1e-6)
    elif model == "huber":
        estimator = LinearRegression(featuresCol="features", labelCol=label,
                                     predictionCol="_prediction", loss="huber", epsilon=1.1,
                                     maxIter=100)
    else:
        estimator = GBTRegressor(featuresCol="features", labelCol=label,
                                 predictionCol="_prediction", maxIter=max_iter,
                                 maxDepth=max_depth, seed=SEED, stepSize=0.2, maxBins=64,
                                 subsamplingRate=1.0)
    fitted = Pipeline(stages=[*feature_pipeline(numeric, categorical), estimator]).fit(
        train.select(*numeric, *categorical, F.col(label).cast("double").alias(label)))
    return fitted.transform(score).select(
        id_col, F.col("_prediction").cast("double").alias(prediction))


def kmeans_clusters(profiles: DataFrame, id_col: str, feature_cols: Sequence[str],
                    k: int, max_iter: int = 50) -> DataFrame:
    """K-means cluster of each profile row; returns ``(id_col, cluster)``.

    Features are standardised first so no single dimension dominates.
    """
    stages = [VectorAssembler(inputCols=list(feature_cols), outputCol="_raw"),
              StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
              KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED,
                     maxIter=max_iter)]
    model = Pipeline(stages=stages).fit(profiles)
    return model.transform(profiles).select(id_col, F.col("cluster").cast("int"))
