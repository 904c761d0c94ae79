"""The cluster settings profile."""

from learnlytics.session import CLUSTER_DEFAULTS, merged_conf, shuffle_partitions_for


def test_existing_settings_win():
    got = merged_conf({"spark.sql.adaptive.enabled": "false"}, {"spark.sql.shuffle.partitions": "400"})
    assert "spark.sql.adaptive.enabled" not in got
    assert got["spark.sql.shuffle.partitions"] == "400"
    assert got["spark.sql.session.timeZone"] == CLUSTER_DEFAULTS["spark.sql.session.timeZone"]


def test_shuffle_partitions_for_size():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 819200
    assert shuffle_partitions_for(10 * 128 * 1024**2 + 1) == 11


def test_command_line_lists_every_job(capsys):
    from learnlytics import __main__ as cli

    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    names = {line.split()[0] for line in out.splitlines() if line.strip()}
    assert {"course_ranking", "watch_time_leaderboard", "price_model"} <= names
    assert not any(n.startswith("_") for n in names)
