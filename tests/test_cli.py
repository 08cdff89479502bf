"""Command line and session sizing."""

from __future__ import annotations

import pytest

from fleetgap.__main__ import find_job, main
from fleetgap.plans import unseen
from fleetgap.session import shuffle_partitions_for


def test_jobs_are_found_by_name():
    assert find_job("count_by_model") is unseen.count_by_model
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_shuffle_partitions_follow_what_is_shuffled():
    assert shuffle_partitions_for(0) == 200
    # Reports are reduced before they are shuffled; some thousand partitions hold them,
    # and every map task keeps a list of them all.
    assert 2_000 < shuffle_partitions_for(100 * 2**40) < 10_000


def test_command_line_shows_a_report(spark, small_dir, capsys):
    main(["count_by_model", small_dir, "--show", "3"])
    out = capsys.readouterr().out
    assert "model" in out and "cnt" in out
