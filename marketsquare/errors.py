"""Custom exceptions raised by the jobs."""


class InputError(ValueError):
    """Raised when the input is unusable, or when strict mode finds rows that would otherwise be rejected."""


class CommitConflict(RuntimeError):
    """Raised when an output was modified unexpectedly while the job was running. Nothing is committed."""
