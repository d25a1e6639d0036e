"""Test dead-letter replay. The missing and corrupt files are synthetic."""

import numpy as np
import pytest
from scanward.operators.changes import (
    DELETE,
    build_prediction_changes,
    with_before_state,
)
from scanward.plans import streams
from tests.support.pictures import encode_png
from tests.test_dead_letters import expected_dead_letters

SAMPLE_PNG = encode_png(
    np.random.default_rng(1).integers(0, 256, (64, 64), dtype=np.uint8)
)


def collect_outcomes_by_path(outcomes_df) -> dict:
    return {
        row.file_path: (row.status, row.attempts, row.last_cause)
        for row in outcomes_df.collect()
    }


def test_replay_preserves_causes_when_files_are_unchanged(spark, folders, tmp_path):
    status_by_cause = {
        "malformed": "unusable",
        "no_path": "unusable",
        "no_file": "waiting",
    }
    expected = [
        (
            row["msg_offset"],
            status_by_cause.get(row["cause"], "failing"),
            int(row["cause"] not in status_by_cause),
            row["cause"],
        )
        for row in expected_dead_letters(spark, folders["awkward"], tmp_path)
    ]
    outcomes_df = streams.dead_letter_replay(spark, folders["awkward"])
    assert sorted(
        outcomes_df.select("msg_offset", "status", "attempts", "last_cause").collect()
    ) == sorted(expected)
