from starsieve.cli import main
from starsieve.llm.jobs import JOBS

main(jobs=JOBS)
