"""Exceptions for expected job failures."""


class AddrforgeError(Exception):
    """Base class that lets callers distinguish expected failures from crashes."""


class MissingInputError(AddrforgeError):
    """A required input directory, table or set of files does not exist."""


class RejectedInputError(AddrforgeError):
    """The input cannot be processed, or is invalid and strict mode forbids quarantining it."""


class VerificationError(AddrforgeError):
    """Output tables failed validation and were not published."""


class ConcurrentCommitError(AddrforgeError):
    """Another job committed to the same warehouse first."""
