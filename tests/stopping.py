"""Fault injection helpers for testing crash recovery and verifying that a job does not read certain files."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_at(owner: type, method: str, n_calls: int) -> Iterator[None]:
    """Patch a method to raise ``SimulatedCrash`` right after call number ``n_calls`` completes."""
    original = getattr(owner, method)
    call_counter = count(1)

    def wrapper(*args):
        result = original(*args)
        if next(call_counter) == n_calls:
            raise SimulatedCrash
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, wrapper)
        yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite the files with zeros so that any job that reads one fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)
