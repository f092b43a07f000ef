import pytest

from tests.support import to_multiset
from watchfloor.cli import main
from watchfloor.governance.masks import REDACTED


@pytest.fixture
def run(stocked, tmp_path):
    memberships_path = tmp_path / "memberships.csv"
    memberships_path.write_text("user,group\nana,soc\ncy,support\n")
    common_args = [
        "--warehouse",
        stocked.root,
        "--source",
        stocked.source,
        "--memberships",
        str(memberships_path),
    ]
    return lambda *args, user="ana": main(
        [*common_args, "--privileged-group", "soc", "--user", user, *args]
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["foundation", "exports"],
        ["--privileged-group", " ", "foundation", "exports"],
        ["--privileged-group", "soc", "foundation"],
    ],
)
def test_foundation_requires_privileged_group_and_source_dir(arguments):
    with pytest.raises(SystemExit):
        main(["--warehouse", "unused", *arguments])


def test_build_runbook_review_and_triage_end_to_end(run, stocked):
    assert run("reset") == run("build-runbook") == 0
    with pytest.raises(PermissionError):
        run("review", "--approve-all", user="cy")
    assert (
        run("review", "--reject", "RB-002", "--approve-all")
        == run("triage", "--limit", "7")
        == run("redact")
        == 0
    )
    assert [
        row.rule_id
        for row in stocked["runbook_rules"].where("status <> 'approved'").collect()
    ] == ["RB-002"]
    assert stocked["incidents"].where("status <> 'new'").count() == 7
    assert {
        row.recommended_by for row in stocked["redacted_recommendations"].collect()
    } == {"ana"}
    assert run("evidence", stocked["triage_recommendations"].first().incident_id) == 0


@pytest.mark.parametrize(
    "job",
    [
        ("tool", "get_account_risk", "ACC-001024"),
        ("sql", "SELECT * FROM get_account_risk('ACC-001024')"),
        ("sql", "SELECT * FROM accounts WHERE account_id = 'ACC-001024'"),
    ],
)
def test_output_is_masked_by_group_membership(run, capsys, job):
    for user, expect_masked in (("ana", False), ("cy", True)):
        run(*job, user=user)
        stdout = capsys.readouterr().out
        assert "ACC-001024" in stdout and (REDACTED in stdout) == expect_masked


def test_json_stream_stops_after_processing_available_files(run, stocked, tmp_path):
    (tmp_path / "scores").mkdir()
    (tmp_path / "scores" / "run.json").write_text(
        '{"score_id": "S", "account_id": "A", "risk_score": 7}\n'
    )
    assert (
        run("stream", "current-risk", str(tmp_path / "scores"), "--format", "json") == 0
    )
    assert stocked["current_risk"].first().risk_score == 7


def test_stored_memberships_apply_when_no_file_is_given(stocked, capsys):
    def run_cli(user, *args):
        common_args = [
            "--warehouse",
            stocked.root,
            "--source",
            stocked.source,
            "--privileged-group",
            "soc",
        ]
        main([*common_args, "--extra-users", "ben", "--user", user, *args])
        return capsys.readouterr().out

    for flag, expect_masked in (("--add", False), ("--remove", True)):
        run_cli("ben", "members", "soc", flag, "cy")
        assert (
            REDACTED in run_cli("cy", "tool", "get_account_risk", "ACC-001024")
        ) == expect_masked


def test_member_removal_overrides_memberships_file(run, capsys):
    run("members", "soc", "--add", "cy", "--remove", "ana")
    for user, expect_masked in (("ana", True), ("cy", False)):
        run("tool", "get_account_risk", "ACC-001024", user=user)
        assert (REDACTED in capsys.readouterr().out) == expect_masked
    with pytest.raises(PermissionError):
        run("review", "--approve-all")


def test_learn_runbook_review_and_retriage_uncovered_incidents_end_to_end(
    run, stocked, tmp_path
):
    before = to_multiset(stocked["incidents"].select("status"))
    assert (
        run("learn-runbook", "--min-rules", "1", "--max-rules", "2")
        == run("review", "--approve-all")
        == 0
    )
    assert (
        run("triage", "--uncovered")
        == run("export-cells", str(tmp_path / "cells"))
        == 0
    )
    after = to_multiset(stocked["incidents"].select("status"))
    assert (
        after[("uncovered",)]
        < before[("uncovered",)]
        == stocked["triage_outcomes"].count()
    )


def test_cross_table_summary_applies_masking(run, capsys):
    run(
        *"summarise --by accounts.email --measure top max account_risk_scores risk_score".split(),
        user="cy",
    )
    assert f"|{REDACTED}|NULL|" in capsys.readouterr().out
    run(
        *"summarise --measure found count accounts 1 --where account_risk_scores risk_score>0".split(),
        user="cy",
    )
    assert "|0    |" in capsys.readouterr().out


def test_extend_runbook_appends_to_existing_rules(run, stocked):
    initial_count = stocked["runbook_rules"].count()
    assert (
        run("extend-runbook", "--max-rules", "1")
        == run("try-runbook", "--min-rules", "1", "--max-rules", "1")
        == 0
    )
    assert stocked["runbook_rules"].count() == initial_count + 1


def test_shortlist_prints_recommendations_without_modifying_rules(run, stocked, capsys):
    assert run("shortlist", "--afresh", "--length", "2") == 0
    stdout = capsys.readouterr().out
    assert (
        stdout.count("|keep") + stdout.count("|approve") == 2 and "|withdraw" in stdout
    )
    assert not stocked.versions("runbook_rules")
