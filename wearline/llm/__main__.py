"""Run a corpus job: ``python -m wearline.llm JOB FOLDER [options]``."""

import sys

from wearline.cli import main
from wearline.llm import jobs

if __name__ == "__main__":
    sys.exit(
        main(jobs={name: getattr(jobs, name) for name in jobs.__all__}, settings={})
    )
