"""Exceptions for expected job failures. The CLI prints them without a traceback."""


class JobError(Exception):
    """A job cannot proceed with the given configuration, inputs or stored state."""


class NotFoundError(JobError, LookupError):
    """A file, table, landing date or run doesn't exist."""


class OutOfOrderError(JobError, ValueError):
    """A load or run is not newer than the data already stored."""


class RejectedRowsError(JobError, ValueError):
    """Staging rejected rows when the caller allowed no rejections."""


class IdempotencyError(JobError):
    """Rerunning a build on the same files produced different rows."""
