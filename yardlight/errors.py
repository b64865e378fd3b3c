"""Exceptions for expected job failures, and helpers for errors raised by user-supplied SQL."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

QUERY_ERRORS = (PySparkException, Py4JJavaError)


class JobError(Exception):
    """Base class for errors that the CLI reports as a failed run, without a stack trace."""


class ConfigError(JobError):
    """A setting or configuration file is missing or invalid."""


class DataQualityError(JobError):
    """A data quality gate failed, so the target table was left unchanged."""


class MissingTableError(JobError):
    """A table required by a job has not been published yet."""


class WriteConflictError(JobError):
    """A concurrent run modified a table after this run opened it. It is safe to retry."""


def get_error_message(error: Exception) -> str:
    """Return the message of a ``QUERY_ERRORS`` exception, without the JVM stack trace."""
    message = (
        error.java_exception.getMessage()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return (message or type(error).__name__).strip()


def has_error_condition(error: Exception, condition: str) -> bool:
    """Check whether a ``QUERY_ERRORS`` exception or its underlying task failure has the given Spark error condition."""
    return f"[{condition}" in str(error)
