"""Objects that Python workers keep between the tasks of one stage.

Workers outlive stages, so a tokenizer with its remembered words would take memory from
whatever runs next.  Here an object lives until the worker turns to another stage.
"""

from __future__ import annotations

import gc
from collections.abc import Callable
from functools import wraps

from pyspark import TaskContext

_kept: dict[tuple, object] = {}
_stage: int | None = None


def leave_earlier_stages() -> None:
    """Let go of what earlier stages kept in this worker."""
    global _stage
    task = TaskContext.get()
    now = task.stageId() if task else None
    if now != _stage:
        _stage = now
        if _kept:
            _kept.clear()
            gc.collect()


def kept_for_stage[**P, T](make: Callable[P, T]) -> Callable[P, T]:
    """Make an object once per worker and stage for each set of (hashable) arguments."""
    @wraps(make)
    def get(*args: P.args) -> T:
        leave_earlier_stages()
        key = (make.__module__, make.__qualname__, *args)
        if key not in _kept:
            _kept[key] = make(*args)
        return _kept[key]

    return get
