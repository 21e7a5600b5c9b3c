"""Exceptions that jobs raise to the scheduler."""

from collections.abc import Sequence


class JobError(Exception):
    """Base class for job failures that an operator can act on."""


class SettingsError(JobError):
    """A required setting is missing or out of range."""


class SourceError(JobError):
    """The source API rejected a request or returned an invalid page."""


class IncompleteCatalogError(SourceError):
    """The source returned only some of its records. Those received have been landed."""


class BatchError(JobError):
    """A landed batch could not be processed; none of its rows were loaded."""


class MissingBatchError(BatchError):
    """A landing directory contains no completed batch."""


class RejectedBatchError(BatchError):
    """A batch failed key, type or field name validation."""

    def __init__(self, file_name: str, reasons: Sequence[str]):
        super().__init__(f"batch {file_name} rejected: {', '.join(reasons)}")
        self.file_name = file_name
        self.reasons = list(reasons)


class FailedChecksError(JobError):
    """Published tables failed their key checks. They are not rolled back."""


class TransferError(JobError):
    """A table was not transferred to the database intact. The previous copy remains in place."""
