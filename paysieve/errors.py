"""Exceptions for invalid input or configuration."""


class PaysieveError(Exception):
    """Base class for all errors raised deliberately by this package."""


class SourceNotFoundError(PaysieveError, FileNotFoundError):
    """An input table or folder does not exist."""


class MissingColumnsError(PaysieveError, ValueError):
    """A table or export file is missing a required column."""


class MalformedLinesError(PaysieveError, ValueError):
    """An export contains malformed lines and the caller did not allow quarantining them."""


class NoHoldOutError(PaysieveError, ValueError):
    """A bundle was trained on all rows, so there is no holdout set to evaluate it on."""


class SingleClassError(PaysieveError, ValueError):
    """The training data does not contain both fraudulent and legitimate payments."""


class BundleNotFoundError(PaysieveError, FileNotFoundError):
    """A folder does not contain a fully saved model bundle."""


class NoSharedFolderError(PaysieveError, RuntimeError):
    """A cluster session has no shared folder configured that all executors can access."""


class LostProgressError(PaysieveError, RuntimeError):
    """A stream's output exists, but the checkpoint tracking its processed input is missing."""


class ConcurrentCommitError(PaysieveError, RuntimeError):
    """Another writer committed to a versioned folder first."""
