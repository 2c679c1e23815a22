"""Retries with exponential backoff for database and search service calls."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from time import sleep
from typing import TypeVar

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class Backoff:
    """Exponential backoff policy that avoids overloading a recovering service.

    Delays are in seconds. Set ``attempts`` to None to retry indefinitely.
    """

    attempts: int | None = 12
    first_wait: float = 0.1
    factor: float = 2.0
    longest_wait: float = 10.0

    def waits(self) -> Iterator[float]:
        """Yield the delays between consecutive attempts."""
        delay = min(self.first_wait, self.longest_wait)
        for _ in count() if self.attempts is None else range(self.attempts - 1):
            yield delay
            delay = min(delay * self.factor, self.longest_wait)

    def call(
        self,
        action: Callable[[], Result],
        retry_on: tuple[type[Exception], ...] = (OSError,),
    ) -> Result:
        """Call ``action``, retrying on ``retry_on`` errors. An error on the final attempt propagates."""
        for delay in self.waits():
            try:
                return action()
            except retry_on as error:
                log.warning("Trying again in %.1f s after: %s", delay, error)
                sleep(delay)
        return action()
