"""Versioned storage for fitted pipelines, so that a model in use is never overwritten."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from emberline.sources.folders import Folder

_VERSION_GLOB = "version-*"


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> str:
    """Atomically save a model as the next version in a folder and return its path."""
    model_dir = Folder(spark, folder)
    temp_name = f"draft-{uuid.uuid4().hex}"
    model.save(model_dir.child(temp_name))
    path = model_dir.child(f"version-{model_dir.count(_VERSION_GLOB) + 1:06d}")
    model_dir.move(temp_name, path)
    return path


def get_latest_model_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest model version in a folder."""
    model_dir = Folder(spark, folder)
    versions = model_dir.entries(_VERSION_GLOB)
    if not versions:
        raise FileNotFoundError(f"There is no model in {folder}")
    return model_dir.child(versions[-1])


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model version in a folder."""
    return PipelineModel.load(get_latest_model_path(spark, folder))
