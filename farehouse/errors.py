"""Custom exceptions raised by jobs."""


class JobError(RuntimeError):
    """Base class for fatal job errors with a user-facing message."""


class UnreadableMonthsError(JobError):
    """Required months of bronze data are missing or corrupt."""


class MissingArtifactError(JobError):
    """A table or model expected from an upstream job does not exist."""


class MissingFeaturesError(JobError):
    """The scoring input is missing features that the model requires."""


class RowCountMismatchError(JobError):
    """Row count reconciliation failed, indicating dropped or duplicated rows."""


def require_equal(description: str, actual: object, expected: object) -> None:
    """Raise RowCountMismatchError if the actual and expected values differ."""
    if actual != expected:
        raise RowCountMismatchError(
            f"{description}: found {actual}, expected {expected}."
        )
