"""Exceptions that abort a job."""


class MissingInput(FileNotFoundError):
    """A required file or table does not exist."""


class CheckFailed(ValueError):
    """Input or output failed validation, so nothing was published."""


class ConcurrentChange(RuntimeError):
    """Another job modified a table before this job could commit its own change to it."""
