"""Run a corpus job: `python -m tarn.llm JOB --data-dir DIR --out-dir DIR [options]`."""

from tarn.cli import main
from tarn.llm.queries import JOBS

if __name__ == "__main__":
    main(JOBS)
