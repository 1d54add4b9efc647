"""Run a corpus job from the command line: `python -m candor.llm JOB DATA_DIR [options]`."""

from candor.cli import main
from candor.llm import jobs

main(jobs={name: getattr(jobs, name) for name in jobs.__all__}, program="candor.llm")
