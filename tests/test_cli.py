"""Test the CLI, from data ingestion to feed serving."""

import pytest

from marquee import cli, tables
from marquee.plans import model


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main(["--store", str(tmp_path / "store"), *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_typed_streams_reject_kafka_source(run):
    with pytest.raises(SystemExit, match="Kafka"):
        run("stream", "trending", "ratings", "--kafka", "broker.invalid:9092")
