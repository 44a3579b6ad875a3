import json

import pytest

from rollcall.cli import build_parser, main
from rollcall.commands import COMMANDS
from tests.builders import make_profile, make_response
from tests.compare import row_multiset, shared_data_dir


def run(command, *flags, **options):
    option_args = (
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    )
    main([command, *flags, *option_args])


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for command, job in COMMANDS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_batch_jobs_read_streaming_job_output(spark, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    responses = [
        make_response(n, [make_profile(gender=gender)])
        for n, gender in enumerate(["male", "other"])
    ]
    lines = (
        json.dumps(row | {"fetched_at": "2025-03-28T12:00:01.5Z"}) for row in responses
    )
    (tmp_path / "landing" / "calls.json").write_text("\n".join(lines))
    paths = {
        name: tmp_path / name for name in ("landing", "topic", "store", "checkpoint")
    }
    formats = {"landing_format": "json", "topic_format": "orc", "store_format": "json"}
    for _ in range(2):
        run("run-all", "--until-idle", table="UserData.User=people", **paths, **formats)

    users_path = tmp_path / "store/people"
    counts_path = tmp_path / "store/UserData.GenderCounts"
    run(
        "check-counts", users=users_path, counts=counts_path, output=tmp_path / "report"
    )
    report = spark.read.parquet(str(tmp_path / "report"))
    assert row_multiset(report, "user_total", "status") == {(2, "equal"): 1}
    run("regions", users=users_path)
    assert "Utopia" in capsys.readouterr().out


def test_cli_options_are_passed_to_job(spark, capsys):
    data_dir = shared_data_dir("sf0.001")
    run(
        "lateness",
        "--delays",
        "7777",
        "8888",
        messages=f"{data_dir}/user_messages.parquet",
    )
    run("inspect", data_dir=data_dir, stage="parse_user_json", show=1)
    stdout = capsys.readouterr().out
    assert "7777" in stdout and "8888" in stdout and "msg_offset" in stdout
