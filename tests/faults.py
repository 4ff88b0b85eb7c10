"""Fault injection helpers for crashing a job at a chosen point and inspecting the files it wrote."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def crash_on(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function or method to raise ``SimulatedCrash`` instead of running on the given call (1-based)."""
    original = getattr(owner, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(owner, name, wrapper):
        yield


def list_data_files(directory: Path) -> set[Path]:
    """Recursively list the part files in a directory. Every write produces new file names."""
    return set(directory.rglob("part-*"))
