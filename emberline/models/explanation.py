"""Per-feature contributions to the probabilities predicted by a saved random forest.

Along a row's decision path, each split changes the estimate from the parent node's fire rate to
the child's. The change is attributed to the split feature, so the contributions sum exactly to the
leaf estimate minus the root estimate.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, arrow_udf, col, inline, lit

from emberline.models.learners import ClassificationTask
from emberline.sources.folders import Folder, escape_glob_path


def explain_forest(
    spark: SparkSession, model_path: str, task: ClassificationTask, df: DataFrame
) -> DataFrame:
    """Explode each row by ``feature``, with its ``feature_value`` and signed ``contribution``.

    A row's contributions sum to its ``probability`` of label 1 minus ``base``, the mean estimate
    of the root nodes. The original feature columns are dropped.
    """
    nodes = _read_nodes(spark, model_path)
    scored = PipelineModel.load(model_path).transform(df)
    feature_structs = arrays_zip(
        lit(list(task.features)).alias("feature"),
        array(*(col(name).cast("double") for name in task.features)).alias(
            "feature_value"
        ),
        col("contribution"),
    )
    return scored.withColumn(
        "contribution", _compute_contributions(nodes, len(task.features))
    ).select(
        *(name for name in df.columns if name not in task.features),
        vector_to_array(col("probability"))[1].alias("probability"),
        lit(nodes["estimate"][nodes["id"] == 0].mean().item()).alias("base"),
        inline(feature_structs),
    )


def _read_nodes(spark: SparkSession, model_path: str) -> dict[str, np.ndarray]:
    """Collect all nodes, sorted by tree and id. The forest's hyperparameters bound their count."""
    folder = Folder(spark, model_path)
    data_dirs = folder.entries("stages/*_RandomForestClassifier_*/data")
    if not data_dirs:
        raise ValueError(f"The model at {model_path} is not a random forest")
    nodes = (
        spark.read.parquet(escape_glob_path(folder.child(data_dirs[0])))
        .select("treeID", "nodeData.*")
        # Skip trees with an empty bootstrap sample, which do not affect the prediction.
        .filter("id > 0 OR impurityStats[0] + impurityStats[1] > 0")
        .selectExpr(
            "treeID AS tree",
            "id",
            "impurityStats[1] / (impurityStats[0] + impurityStats[1]) AS estimate",
            "split.featureIndex AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "if(leftChild < 0, 0, leftChild - id) AS to_left",
            "if(rightChild < 0, 0, rightChild - id) AS to_right",
        )
        .toArrow()
        .sort_by([("tree", "ascending"), ("id", "ascending")])
    )
    return {name: nodes[name].to_numpy() for name in nodes.column_names}


def _compute_contributions(nodes: dict[str, np.ndarray], n_features: int) -> Column:
    """Compute contributions by vectorized tree traversal. Leaves point to themselves and add 0."""
    roots = np.flatnonzero(nodes["id"] == 0)

    def traverse_trees(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy().reshape(-1, n_features)
        contributions = np.zeros_like(values)
        row_indices = np.arange(len(values))
        for root in roots:
            current = np.full(len(values), root)
            while nodes["to_left"][current].any():
                feature = nodes["feature"][current]
                goes_left = values[row_indices, feature] <= nodes["threshold"][current]
                child = current + np.where(
                    goes_left, nodes["to_left"][current], nodes["to_right"][current]
                )
                contributions[row_indices, feature] += (
                    nodes["estimate"][child] - nodes["estimate"][current]
                )
                current = child
        offsets = np.arange(0, contributions.size + 1, n_features, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, contributions.ravel() / len(roots))

    return arrow_udf(traverse_trees, "array<double>")(vector_to_array(col("features")))
