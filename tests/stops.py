"""Fault injection for simulating a job crash at a specific write."""

from contextlib import contextmanager

import pytest


@contextmanager
def stopped_at(
    owner: type, method: str, condition=lambda *args: True, after: bool = False
):
    """Inject a failure into calls matching `condition` and assert that the enclosed job raises it.

    The error is raised before the original method runs, or after it if `after` is true.
    """
    original = getattr(owner, method)

    def failing_method(*args, **kwargs):
        if not condition(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, method, failing_method)
        yield
