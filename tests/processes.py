"""Helper for running a shelfrank CLI command in a subprocess."""

import os
import subprocess
import sys
from pathlib import Path

_SUBMIT_ARGS = (
    "--conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=2 pyspark-shell"
)


def run_in_subprocess(command: str, **options: str) -> None:
    args = [f"--{name}={value}" for name, value in options.items()]
    subprocess.run(
        [sys.executable, "-m", "shelfrank", command, *args],
        cwd=Path(__file__).parents[1],
        env={**os.environ, "PYSPARK_SUBMIT_ARGS": _SUBMIT_ARGS},
        check=True,
        timeout=600,
    )
