"""A plain local session, without a checkpoint folder of its own."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

FIT = """
import sys
from velocast.plans import linear_forecasts
from velocast.session import build_session
print(linear_forecasts.calendar_log_ols_forecast(build_session("local[2]"), sys.argv[1]).count())
"""


def test_models_fit_without_the_checkpoint_setting(small_dir):
    done = subprocess.run([sys.executable, "-c", FIT, small_dir], cwd=Path(__file__).resolve().parents[1], capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.split()[-1]) > 0
