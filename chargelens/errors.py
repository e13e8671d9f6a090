"""Exceptions that callers can handle."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException


class ChargelensError(Exception):
    """Base class for this library's exceptions."""


class MissingInputError(ChargelensError):
    """An input table, file or stored output does not exist."""


class SchemaError(ChargelensError):
    """A required input column is missing or has the wrong type."""


class ConfigurationError(ChargelensError):
    """A required setting is missing or invalid."""


class WriteError(ChargelensError):
    """An output could not be written; previously published data is unchanged."""


@contextmanager
def expecting_input(path: str) -> Iterator[None]:
    """Raise ``MissingInputError`` when Spark reports a missing or empty input path."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"No input found at {path}") from None
        raise
