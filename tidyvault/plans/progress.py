"""Progress callbacks and error formatting for long-running jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError

# Called with the phase name after the phase's data is written and before its completion is logged.
PhaseListener = Callable[[str], None]


class Cancelled(BaseException):
    """Raised by a listener to cancel a job. Like an interrupt, it is not logged as a failure."""


def ignore_phase(phase: str) -> None:
    """Default no-op listener."""


@contextmanager
def cancel_after_phase(last_phase: str) -> Iterator[PhaseListener]:
    """Yield a listener that aborts a job after ``last_phase``, for testing crash recovery."""

    def listener(phase: str) -> None:
        if phase == last_phase:
            raise Cancelled(phase)

    with suppress(Cancelled):
        yield listener


def error_text(error: Exception) -> str:
    """Return the error message without any JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip() or type(error).__name__
