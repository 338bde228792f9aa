"""Exceptions that fail a job with an actionable error message."""


class RotorlensError(Exception):
    """Base class for exceptions raised explicitly by this library."""


class MissingInputError(RotorlensError):
    """A required table, directory or saved model does not exist."""


class UnusableDataError(RotorlensError):
    """The input exists but is unsuitable for the operation, such as a comparison without a baseline."""


class StorageError(RotorlensError):
    """No safe output location is available, or a written table failed validation."""
