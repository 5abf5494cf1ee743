"""Exceptions that a job's caller is expected to handle."""


class InputError(ValueError):
    """Raised when a job cannot start because an input or a required column is missing."""
