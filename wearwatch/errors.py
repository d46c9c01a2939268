"""User-facing exceptions that job operators are expected to act on."""


class WearwatchError(Exception):
    """Base class for exceptions explicitly raised by this library."""


class MissingInputError(WearwatchError):
    """Raised when an input file or table is not found or is missing a required column."""


class UnreadableInputError(WearwatchError):
    """Raised when an input has malformed records and no quarantine path is configured."""


class ModelUnavailableError(WearwatchError):
    """Raised when no complete, loadable model is available for scoring."""
