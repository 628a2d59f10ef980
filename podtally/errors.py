"""User-facing exceptions for invalid input or configuration."""


class PodtallyError(Exception):
    """Base class for this package's exceptions."""


class MissingFieldError(PodtallyError):
    """A log or event file is missing a field required for counting."""


class InvalidInputError(PodtallyError):
    """An invalid row or rejected file was encountered in strict mode."""


class RuleListError(PodtallyError):
    """The player and bot rule list is invalid."""
