"""Exceptions that jobs report as readable messages instead of Spark stack traces."""


class SurgecastError(Exception):
    """Base class for all errors explicitly raised by this library."""


class UnreadableInputError(SurgecastError):
    """A table is missing, is corrupt or lacks a required column."""


class NotEnoughDataError(SurgecastError, ValueError):
    """No rows are available for training or validation."""


class ModelError(SurgecastError, ValueError):
    """A model is invalid or unusable."""
