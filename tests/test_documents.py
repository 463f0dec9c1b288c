"""Check that the documentation and CLI help list every job."""

import re
from pathlib import Path

import pytest

from matchlake.cli import build_parser
from matchlake.jobs import discover_jobs


@pytest.mark.parametrize("document", ["README.md", "JOBS.md"])
def test_every_job_is_documented(document):
    text = (Path(__file__).parents[1] / document).read_text(encoding="utf-8")
    assert discover_jobs().keys() <= set(re.findall(r"`(\w+)`", text))


def test_cli_help_lists_every_job():
    assert discover_jobs().keys() <= set(build_parser().format_help().split())
