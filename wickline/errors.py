"""Exceptions raised before a job writes any output."""


class WicklineError(Exception):
    """Base class for exceptions raised explicitly by this library."""


class MissingInputError(WicklineError):
    """A table, a model or the output of an upstream stage does not exist."""


class MissingColumnError(WicklineError):
    """An input is missing a required column."""


class EmptyInputError(WicklineError):
    """An input exists but contains no usable rows."""
