"""Exceptions for input problems that the user can fix."""


class InputError(ValueError):
    """Raised when the inputs are invalid or insufficient for the job."""


class NoSensorFilesError(InputError):
    """Raised when the sensor folder contains no sensor files."""


class NoTrainingRowsError(InputError):
    """Raised when no usable sensor file has a sample on a day with a measured depth."""


class TooManyFeaturesError(InputError):
    """Raised when the headers define more distinct features than a model or wide table supports."""
