"""Exceptions raised when a job aborts."""


class Refused(Exception):
    """A job aborted intentionally without modifying any stored table."""


class SchemaMismatchError(Refused):
    """A table's columns or types do not match its declared schema."""


class ConstraintViolationError(Refused):
    """Rows violate a key or other constraint that is enforced before writing."""


class SequenceExhaustedError(Refused):
    """A bounded, non-cycling sequence has too few values remaining."""


class ConcurrentCommitError(Refused):
    """Another job committed to the store while this job was running."""
