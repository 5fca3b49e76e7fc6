"""Exceptions that jobs raise for problems with their input or target."""


class LoadError(Exception):
    """A job cannot continue. Previously stored data is unchanged."""


class SchemaError(LoadError):
    """A required input column is missing or has the wrong type."""


class FaultyInputError(LoadError):
    """A strict load rejected its input. ``faults`` is the number of validation failures."""

    def __init__(self, message: str, faults: int = 1):
        super().__init__(message)
        self.faults = faults


class IncompleteScanError(FaultyInputError):
    """A paginated listing is incomplete, and the caller requires complete listings."""


class UnknownUnitError(FaultyInputError):
    """A size has a missing or unsupported unit, and the caller requires strict units."""
