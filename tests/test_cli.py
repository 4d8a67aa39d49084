"""The command line lists jobs and runs one into an output folder."""

from __future__ import annotations

import pytest

from ratingscope.__main__ import main


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--tables", "/nowhere"])
