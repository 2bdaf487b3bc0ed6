"""Exceptions that abort a job. In both cases nothing is published."""


class Refused(Exception):
    """Raised when the input or settings violate a job's preconditions, for example a second currency conversion."""


class CheckFailed(Exception):
    """Raised when the tables a job has written fail validation."""
