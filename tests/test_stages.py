"""Tests for checkpoint retention and recovery in multi-stage pipelines."""

import pytest

from halfstar.plans.stages import run_stages
from tests.comparing import collect_sorted_rows
from tests.stopping import SimulatedCrash, stop_before_commit


def test_pipeline_resumes_after_last_completed_stage_and_deletes_only_its_own_checkpoints(
    spark, tmp_path
):
    calls = []

    def make_append_stage(letter: str):
        return letter, lambda df: calls.append(letter) or df.selectExpr(
            f"concat(word, '{letter}') AS word"
        )

    def list_checkpoints() -> list[str]:
        return sorted(
            marker.parent.parent.name for marker in tmp_path.glob("*/*/_FINISHED")
        )

    input_df = spark.sql("SELECT '' AS word")
    stages = [make_append_stage(letter) for letter in "abcde"]
    with pytest.raises(SimulatedCrash), stop_before_commit("3-c"):
        run_stages(input_df, stages, str(tmp_path))
    assert list_checkpoints() == ["2-b"]
    for _ in range(2):
        assert collect_sorted_rows(run_stages(input_df, stages, str(tmp_path))) == [
            ("abcde",)
        ]
    assert "".join(calls) == "abccde"
    assert list_checkpoints() == ["2-b", "5-e"]
