"""Separates classifier errors, which fail one fit, from fatal infrastructure errors."""

from __future__ import annotations

import builtins
import logging
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.errors import PythonException

_PYTHON_INFRASTRUCTURE_ERRORS = (OSError, MemoryError, ImportError)

# JVM exceptions that indicate invalid input data. Storage errors, lost executors and cancelled
# jobs do not match.
_JVM_CLASSIFIER_ERROR_PATTERN = re.compile(
    r"java\.lang\.(IllegalArgumentException|ArithmeticException|AssertionError)"
    r"|org\.apache\.spark\.SparkRuntimeException|breeze\..*"
)


class FailureGuard(AbstractContextManager):
    """Context manager that logs and suppresses errors raised by a user-defined classifier.

    Storage, memory, executor and session failures propagate. They are unrelated to the classifier,
    and skipping the affected fold would make a study report an incorrect mean.
    """

    def __exit__(
        self, kind: type | None, error: BaseException | None, traceback: object
    ) -> bool:
        if suppress := isinstance(error, Exception) and _is_classifier_error(error):
            logging.getLogger("separatrix").warning(
                "a classifier failed on a group: %r", error
            )
        return suppress


def _is_classifier_error(error: BaseException) -> bool:
    if isinstance(
        error, PythonException
    ):  # Python worker errors are only available as text.
        names = re.findall(r"(?m)^\w+Error", str(error))
        error_types = (getattr(builtins, name, object) for name in names)
        return not any(
            issubclass(cls, _PYTHON_INFRASTRUCTURE_ERRORS) for cls in error_types
        )
    throwable = getattr(error, "java_exception", None) or getattr(
        error, "_origin", None
    )
    if throwable is not None:
        hierarchies = [
            set(_iter_class_hierarchy(cause)) for cause in _iter_causes(throwable)
        ]
        is_io_error = any("java.io.IOException" in names for names in hierarchies)
        return (
            any(map(_JVM_CLASSIFIER_ERROR_PATTERN.fullmatch, hierarchies[-1]))
            and not is_io_error
        )
    if isinstance(error, (*_PYTHON_INFRASTRUCTURE_ERRORS, Py4JError)):
        return False
    return error.__cause__ is None or _is_classifier_error(error.__cause__)


def _iter_causes(throwable: JavaObject | None) -> Iterator[JavaObject]:
    while throwable is not None:
        yield throwable
        throwable = throwable.getCause()


def _iter_class_hierarchy(throwable: JavaObject) -> Iterator[str]:
    java_class = throwable.getClass()
    while java_class is not None:
        yield java_class.getName()
        java_class = java_class.getSuperclass()
