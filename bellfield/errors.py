"""Exceptions raised when fitting models, loading models or running jobs."""


class BellfieldError(ValueError):
    """Base class for all errors explicitly raised by this package."""


class InvalidSettingsError(BellfieldError):
    """A parameter or path is invalid for the job."""


class InvalidInputError(BellfieldError):
    """The training data is empty, is malformed or has zero variance."""


class EmptyInputError(InvalidInputError):
    """The training input is empty."""

    def __init__(self, message: str = "there are no rows to train on") -> None:
        super().__init__(message)


class InvalidModel(BellfieldError):
    """A stored or supplied network is missing, has the wrong class or is inconsistent."""


class ConvergenceError(BellfieldError):
    """An iterative solver reached its iteration limit before converging to the requested tolerance."""
