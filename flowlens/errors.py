"""Exceptions raised by jobs."""


class InputError(RuntimeError):
    """Raised when a job's input is missing, partially written or has no usable data."""


class ConvergenceError(RuntimeError):
    """Raised when a model fails to converge within its iteration limit."""
