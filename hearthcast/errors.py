"""Errors that callers may want to handle."""


class InputError(ValueError):
    """Raised when a job's input is invalid or not allowed."""


class CommitConflict(RuntimeError):
    """Raised when a concurrent run commits to the same store first."""
