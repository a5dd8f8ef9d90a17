"""Exceptions raised when a job's input or configuration cannot produce a correct result."""


class ShelfrankError(Exception):
    """Base class for all shelfrank exceptions."""


class MissingColumnError(ShelfrankError):
    """An input is missing a required column."""


class BadInputError(ShelfrankError):
    """An input has invalid rows that cannot be quarantined, or no usable training data."""


class IncompleteModelError(ShelfrankError):
    """A model directory is missing an artifact required for scoring."""


class StorageError(ShelfrankError):
    """A directory cannot be used for the requested operation."""
