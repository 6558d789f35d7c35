"""The command-line runner works end to end on the small test folder."""

import os
import subprocess
import sys


def test_cli_order_features(data_root, scratch_dir):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    result = subprocess.run(
        [
            sys.executable, "-m", "churnkit", "--master", "local[2]",
            "order-features", "--data", os.path.join(data_root, "sf0.001"), "--out", scratch_dir,
        ],
        cwd=repo,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert "order feature table:" in result.stdout
    assert os.path.isdir(os.path.join(scratch_dir, "order_features"))
    assert os.path.isdir(os.path.join(scratch_dir, "order_features_tsv"))
