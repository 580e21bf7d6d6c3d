"""Jobs that train a surface model from point files and predict heights for target points."""

from pyspark.sql import DataFrame, SparkSession

from bellfield.functions.columns import assemble_features
from bellfield.functions.scoring import prediction
from bellfield.ml.estimator import GaussianNetwork
from bellfield.ml.model import GaussianNetworkModel, load_model, save_model
from bellfield.network import Network
from bellfield.operators.features import with_features
from bellfield.operators.grids import require_2d_networks
from bellfield.sources.point_files import (
    parse_targets,
    read_predictions,
    read_samples,
    write_predictions,
)
from bellfield.sources.storage import persisted, quarantine, require_disjoint_paths
from bellfield.sources.text_files import read_lines


def with_predicted_heights(points_df: DataFrame, surface: Network) -> DataFrame:
    """Add a ``prediction`` column with the surface height at each row's x and y."""
    require_2d_networks(surface)
    return points_df.withColumn(
        "prediction", prediction(assemble_features(["x", "y"]), surface)
    )


def resample_lines(
    lines_df: DataFrame, surface: Network, output_path: str, quarantine_path: str
) -> None:
    """Write predictions for valid target lines and quarantine invalid ones, overwriting both directories."""
    with persisted(parse_targets(lines_df)) as parsed_df:
        write_predictions(
            with_predicted_heights(quarantine(parsed_df, quarantine_path), surface),
            output_path,
        )


def train_from_files(
    spark: SparkSession,
    estimator: GaussianNetwork,
    training_path: str,
    model_path: str,
    quarantine_path: str,
) -> GaussianNetworkModel:
    """Fit z as a function of x and y from files with a header, save the model, and return the reloaded copy."""
    require_disjoint_paths(
        spark, training=training_path, model=model_path, quarantine=quarantine_path
    )
    estimator = (
        estimator.copy().setParams(featuresCol="features", labelCol="z").validated()
    )
    with persisted(read_samples(spark, training_path)) as parsed_df:
        model = estimator.fit(
            with_features(quarantine(parsed_df, quarantine_path), ["x", "y"])
        )
    save_model(spark, model, model_path)
    return load_model(spark, model_path)


def predict_files(
    spark: SparkSession,
    model_path: str,
    targets_path: str,
    output_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Score headerless point files with a saved model, write the predictions, and read them back."""
    require_disjoint_paths(
        spark,
        model=model_path,
        targets=targets_path,
        output=output_path,
        quarantine=quarantine_path,
    )
    resample_lines(
        read_lines(spark, targets_path),
        load_model(spark, model_path).network,
        output_path,
        quarantine_path,
    )
    return read_predictions(spark, output_path)


def train_and_resample(
    spark: SparkSession,
    estimator: GaussianNetwork,
    training_path: str,
    targets_path: str,
    output_path: str,
    model_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Run the end-to-end job: train, save and reload the model, then write its predictions for the targets."""
    output_paths = {
        "output": output_path,
        "model": model_path,
        "quarantine": quarantine_path,
    }
    require_disjoint_paths(spark, training=training_path, **output_paths)
    require_disjoint_paths(spark, targets=targets_path, **output_paths)
    targets_df = read_lines(spark, targets_path)
    model = train_from_files(
        spark, estimator, training_path, model_path, f"{quarantine_path}/training"
    )
    resample_lines(targets_df, model.network, output_path, f"{quarantine_path}/targets")
    return read_predictions(spark, output_path)
