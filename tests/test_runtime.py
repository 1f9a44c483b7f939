"""Tests that jobs restore Spark settings and clean up intermediate tables."""

import subprocess
import sys
from contextlib import ExitStack
from pathlib import Path

import pytest
from forecourt.runtime import temporary_setting
from tests.support import SimulatedJobFailure

SETTING = "spark.forecourt.example"

WRITE_TABLE_AND_OUTPUT_SCRIPT = """
import sys
from forecourt.runtime import CHECKPOINT_SETTING, as_parquet, session_builder
from forecourt.sources.store import Store

spark = session_builder().master("local[1]").config(CHECKPOINT_SETTING, sys.argv[1]).getOrCreate()
Store.for_job(spark, "job", None).write("result", as_parquet(spark.range(3)))
"""


@pytest.mark.parametrize("before", [None, "own"])
def test_setting_is_restored_when_last_overlapping_context_exits(spark, before):
    session = spark.newSession()
    if before:
        session.conf.set(SETTING, before)
    first_context = ExitStack()
    first_context.enter_context(temporary_setting(session, SETTING, "held"))
    with pytest.raises(SimulatedJobFailure), temporary_setting(
        session, SETTING, "held"
    ):
        first_context.close()
        assert session.conf.get(SETTING) == "held"
        raise SimulatedJobFailure
    assert session.conf.get(SETTING, None) == before


def test_application_exit_deletes_intermediate_tables_and_keeps_outputs(tmp_path):
    # The JVM inherits the captured pipes, so subprocess.run also waits for the JVM to exit.
    command = [sys.executable, "-c", WRITE_TABLE_AND_OUTPUT_SCRIPT, tmp_path]
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
        capture_output=True,
    )
    assert [folder.name.split("-")[0] for folder in tmp_path.glob("*/*")] == ["job"]
