"""Gaussian radial basis networks and surface resampling on Apache Spark."""

import sys

from pyspark import cloudpickle

from bellfield.ml.estimator import GaussianNetwork
from bellfield.ml.features import FeatureAssembler, FeatureStandardizer
from bellfield.ml.model import GaussianNetworkModel
from bellfield.network import Network

__all__ = [
    "FeatureAssembler",
    "FeatureStandardizer",
    "GaussianNetwork",
    "GaussianNetworkModel",
    "Network",
]

# Pickle task functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
