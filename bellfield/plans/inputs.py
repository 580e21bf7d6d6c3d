"""Input readers, model helpers and settings shared across queries."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from bellfield.functions.columns import assemble_features, is_dense_vector, is_finite
from bellfield.ml.estimator import GaussianNetwork
from bellfield.ml.model import GaussianNetworkModel, save_model
from bellfield.network import Network
from bellfield.operators.samples import Samples
from bellfield.sources.catalog import load_named_centers, load_named_models
from bellfield.sources.storage import new_folder
from bellfield.sources.tables import read_table
from bellfield.sources.text_files import export_lines

SURFACE_UNITS = 200
WIDTH_FACTOR = 3.0
SEED = 1995
VECTOR_DIMENSION = 8
SPARSE_DIMENSION = 256

CENTER_XY = ("center[0] AS center_x", "center[1] AS center_y")


def read_located_points(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read the points with finite x and y, and assemble those coordinates into a ``features`` column."""
    return (
        read_table(spark, sf_dir, table)
        .filter(is_finite("x", "y"))
        .withColumn("features", assemble_features(["x", "y"]))
    )


def measured(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read the points with finite x, y and z, with x and y assembled into ``features``."""
    return read_located_points(spark, sf_dir, table).filter(is_finite("z"))


def positions(spark: SparkSession, sf_dir: str) -> Samples:
    """Return the survey points with finite x and y as unlabeled samples."""
    return Samples(read_located_points(spark, sf_dir, "survey_points"), dimension=2)


def heights(spark: SparkSession, sf_dir: str, table: str = "survey_points") -> Samples:
    """Return the points with finite x, y and z as samples, using z as the label."""
    return Samples(measured(spark, sf_dir, table), label="z", dimension=2)


def vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the feature rows whose vector is finite and has length ``VECTOR_DIMENSION``."""
    return read_table(spark, sf_dir, "feature_rows").filter(
        is_dense_vector("features", VECTOR_DIMENSION)
    )


def read_labeled_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the feature rows with a valid vector and a finite label."""
    return vectors(spark, sf_dir).filter(is_finite("label"))


def load_stored_model(
    spark: SparkSession, sf_dir: str, name: str
) -> GaussianNetworkModel:
    """Load a model by name from the ``saved_models`` table."""
    return load_named_models(read_table(spark, sf_dir, "saved_models"), [name])[0]


def load_stored_network(spark: SparkSession, sf_dir: str, name: str) -> Network:
    """Load the named model's network parameters from the ``saved_models`` table."""
    return load_stored_model(spark, sf_dir, name).network


def load_center_set(spark: SparkSession, sf_dir: str, name: str) -> np.ndarray:
    """Load a set of predefined centers by name from the ``center_sets`` table."""
    return load_named_centers(read_table(spark, sf_dir, "center_sets"), [name])[0]


def export_as_files(spark: SparkSession, sf_dir: str, table: str) -> str:
    """Export a table of raw lines as text files and return the output folder."""
    folder = new_folder(spark, table)
    export_lines(read_table(spark, sf_dir, table), folder)
    return folder


def make_kmeans_estimator(n_units: int, label_col: str = "label") -> GaussianNetwork:
    """Create an estimator that finds centers with k-means, using the shared width factor and seed."""
    return GaussianNetwork(
        numGauss=n_units, widthFactor=WIDTH_FACTOR, seed=SEED, labelCol=label_col
    )


def make_fixed_center_estimator(
    centers: np.ndarray, label_col: str = "label"
) -> GaussianNetwork:
    """Create an estimator with fixed centers, using the shared width factor."""
    return GaussianNetwork(
        initialCenters=centers.tolist(),
        numGauss=len(centers),
        maxIter=0,
        widthFactor=WIDTH_FACTOR,
        labelCol=label_col,
    )


def save_surface_model(spark: SparkSession, network: Network, job_name: str) -> None:
    """Save a network that predicts z from x and y as a model in a new folder."""
    save_model(
        spark,
        GaussianNetworkModel(network, labelCol="z"),
        f"{new_folder(spark, job_name)}/model",
    )
