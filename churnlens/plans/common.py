"""Building blocks shared by the named jobs: read, clean, featurise, score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.config import materialize
from churnlens.operators.cleaning import clean_customers
from churnlens.operators.features import FeatureModel, fit_features
from churnlens.operators.trees import TreeEnsemble
from churnlens.sources.tables import read_subscribers, read_table


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """clean_customers over the subscriber export (merged profiles)."""
    return clean_customers(read_subscribers(spark, root))


def cleaned_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned subscriber rows without merging profiles; exact copies dropped."""
    return clean_customers(read_subscribers(spark, root).dropDuplicates(), dedupe=False)


def feature_model(spark: SparkSession, root: str) -> FeatureModel:
    """Feature statistics fitted on the cleaned subscribers."""
    return fit_features(cleaned(spark, root))


def fitted_customers(spark: SparkSession, root: str) -> tuple[DataFrame, FeatureModel]:
    """The cleaned subscribers and the statistics fitted on them; profiles are merged once for all that reads them."""
    clean = materialize(cleaned(spark, root))
    return clean, fit_features(clean)


def features(spark: SparkSession, root: str, labelled: bool = False) -> DataFrame:
    """build_features over clean_customers: ID, 44 features, label."""
    clean, model = fitted_customers(spark, root)
    out = model.transform(clean)
    return out.where(F.col("Churn").isNotNull()) if labelled else out


def tree_model(spark: SparkSession, root: str) -> TreeEnsemble:
    return TreeEnsemble.from_dataframe(read_table(spark, root, "tree_nodes"))


def scored_features(spark: SparkSession, root: str, labelled: bool = False,
                    model: TreeEnsemble | None = None) -> DataFrame:
    """Feature rows with the tree model's churn probability ``p``."""
    model = model or tree_model(spark, root)
    return features(spark, root, labelled).withColumn("p", model.probability())


def labelled_scores(spark: SparkSession, root: str) -> DataFrame:
    """(p, y) for labelled cleaned subscribers: the input of every metric."""
    return scored_features(spark, root, labelled=True).select(
        "p", F.col("Churn").alias("y")
    )


def engineered(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned subscribers with every engineered feature and the source columns."""
    clean, model = fitted_customers(spark, root)
    return model.engineered(clean)
