"""``python -m chargelens.llm``: the command line, with the corpus jobs as its commands."""

import sys

from chargelens.cli import main
from chargelens.llm.jobs import JOBS

sys.exit(main(commands={job.__name__: job for job in JOBS}))
