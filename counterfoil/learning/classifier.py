"""Train, save, load and evaluate a binary classifier."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, lit

# Fallback score for every row when there is not enough training data to fit a model.
NEUTRAL_SCORE = 0.5


def count_labels(df: DataFrame) -> tuple[int, int]:
    """Return the counts of positive and negative ``label`` values."""
    return tuple(df.agg(count_if("label"), count_if(~col("label"))).first())


def _assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def fit_and_save(
    train_df: DataFrame, feature_cols: Sequence[str], model_dir: str
) -> None:
    """Fit a logistic regression on the boolean ``label`` and save it. Light regularisation guards against label noise."""
    examples = _assemble_features(train_df, feature_cols).select(
        "features", col("label").cast("double")
    )
    LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(examples).save(
        model_dir
    )


def with_score(df: DataFrame, feature_cols: Sequence[str], model_dir: str) -> DataFrame:
    """Add a ``score`` column with the positive-class probability predicted by a saved model."""
    predictions = LogisticRegressionModel.load(model_dir).transform(
        _assemble_features(df, feature_cols)
    )
    return predictions.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def evaluate_scores(scored_df: DataFrame) -> DataFrame:
    """Compute class counts, ROC AUC and the Brier score over rows with a non-null ``label``."""
    labelled_df = scored_df.filter(col("label").isNotNull()).withColumn(
        "truth", col("label").cast("double")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="truth"
    )
    auc = evaluator.evaluate(labelled_df) if all(count_labels(labelled_df)) else None
    return labelled_df.agg(
        count_if("label").alias("positives"),
        count_if(~col("label")).alias("negatives"),
        lit(auc).cast("double").alias("area_under_roc"),
        avg((col("score") - col("truth")) ** 2).alias("brier_score"),
    )
