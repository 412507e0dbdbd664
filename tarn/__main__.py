"""Run a lake job: `python -m tarn JOB --data-dir DIR --out-dir DIR [options]`."""

from tarn.cli import main
from tarn.jobs import JOBS


def run() -> None:
    """Entry point for the `tarn` command."""
    main(JOBS)


if __name__ == "__main__":
    run()
