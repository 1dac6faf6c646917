"""The spread of a break-in against a plain replay of all logins, and sudo lines of odd forms."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest

from logloom.operators import access
from tests.conftest import duck_for


def replay(logins, start):
    """Follow logins in time order; those of one moment are repeated until nothing changes."""
    held, out = {("source", start)}, {}
    for at, moment in groupby(logins, key=lambda r: r[0]):
        moment, linked, grown = list(moment), set(), True
        while grown:
            grown = False
            for _, line, source, user in moment:
                names = {("source", source), ("user", user)}
                if line not in linked and names & held:
                    linked.add(line)
                    held |= names
                    grown = True
                    for name in names:
                        out[name] = min(out.get(name, (at, line)), (at, line))
    return {(*name, *login) for name, login in out.items()}


@pytest.mark.parametrize("folder, start, since", [
    ("odd", "bastion-01", None), ("sf0.01", "bastion-01", None), ("sf0.01", "mail-00007", "2026-12-20 00:00:00"),
    ("odd", "no-such-machine", None)])
def test_spread_matches_replay(spark, data_root, folder, start, since):
    base = f"{data_root}/{folder}"
    logins = duck_for(base).execute(access.COMPROMISE_LOGINS_SQL).fetchall()
    logins = [r for r in logins if since is None or r[0] >= dt.datetime.fromisoformat(since)]
    got = access.compromise_spread(spark.read.parquet(f"{base}/log_lines.parquet"), start, since)
    assert {tuple(r) for r in got.collect()} == replay(logins, start)


def test_logins_of_one_moment_follow_each_other_in_any_order(spark):
    lines = spark.createDataFrame(
        [(i, source, f"Mar 01 10:00:0{second} h systemd: Starting Session {i} of user {user}.", dt.datetime(2026, 3, 2))
         for i, (second, source, user) in enumerate([(1, "c", "bob"), (1, "b", "bob"), (1, "b", "ann"), (1, "a", "ann"),
                                                     (0, "c", "eve"), (2, "d", "eve")])],
        "line_id long, source string, line string, received_at timestamp_ntz")
    got = {(r["kind"], r["name"]) for r in access.compromise_spread(lines, "a").collect()}
    assert got == {("source", "a"), ("source", "b"), ("source", "c"), ("user", "ann"), ("user", "bob")}


def test_sudo_lines(spark):
    """Made-up commands: odd spacing, no target user, marks inside the command, no time."""
    texts = ["sudo:   ann : TTY=pts/0 ; PWD=/ ; USER=root ; COMMAND=/bin/ls ; USER=x ; COMMAND=y",
             "sudo[12]: ann : COMMAND=", "sudo: ann: COMMAND=/bin/ls", "sudo: COMMAND=a : b",
             "pseudo: ann : COMMAND=ls", "sudo: ann : USER=root ; COMMAND=id"]
    lines = spark.createDataFrame(
        [(i, "a", f"Mar 01 10:00:00 h {text}", None if i == 1 else dt.datetime(2026, 3, 2)) for i, text in enumerate(texts)]
        + [(9, "a", "Mar 01 09:00:00 h systemd: Starting Session 4 of user ann.", dt.datetime(2026, 3, 2))],
        "line_id long, source string, line string, received_at timestamp_ntz")
    got = {r["line_id"]: tuple(r)[3:] for r in access.sudo_audit(lines, lines.where("false")).collect()}
    nine = dt.datetime(2026, 3, 1, 9)
    assert got == {0: ("ann", "root", "/bin/ls ; USER=x ; COMMAND=y", 0, 1, nine),
                   1: ("ann", None, "", None, None, None), 5: ("ann", None, "id", 0, 1, nine)}
