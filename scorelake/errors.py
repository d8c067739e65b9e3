"""Custom exceptions raised by jobs."""


class DataQualityError(RuntimeError):
    """Raised when data violates a constraint that downstream steps depend on."""
