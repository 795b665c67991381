"""Repeating calls to another service while a repeat can help."""

from __future__ import annotations

import random
import time
from collections.abc import Callable
from typing import TypeVar

Result = TypeVar("Result")

# Errors of a lost, refused or overloaded connection; any other error is raised at once.
CURABLE = (ConnectionError, TimeoutError)


def keep_trying(call: Callable[[], Result], seconds: float = 300.0, longest_pause: float = 20.0,
                sleep=time.sleep) -> tuple[Result, int]:
    """The result of ``call()`` and the number of calls it took, within a budget of ``seconds``.

    Each pause is about as long as the time already spent, at random from half to one and
    a half times that, so that many tasks do not come back to the service at once.
    """
    began, calls = time.monotonic(), 0
    while True:
        calls += 1
        try:
            return call(), calls
        except CURABLE:
            spent = time.monotonic() - began
            pause = random.uniform(0.5, 1.5) * min(max(spent, 0.2), longest_pause)
            if spent + pause > seconds:
                raise
            sleep(pause)
