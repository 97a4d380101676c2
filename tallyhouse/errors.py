"""Exceptions that jobs raise to avoid writing unreliable output."""


class TallyhouseError(Exception):
    """Base class for expected job failures."""


class EmptyOutputError(TallyhouseError):
    """A job would overwrite a valid export or published table with empty output."""


class RejectedFileError(TallyhouseError):
    """An input file is invalid and the job is configured to fail fast."""


class UnreadableTableError(TallyhouseError):
    """A stored table is missing or corrupt."""


class ConcurrentWriteError(TallyhouseError):
    """Another job changed a stored table while this one was writing to it."""
