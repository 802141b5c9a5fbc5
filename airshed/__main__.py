"""Run a job with `python -m airshed ...` or `spark-submit airshed/__main__.py ...`."""

import sys

from airshed.cli import main

if __name__ == "__main__":
    sys.exit(main())
