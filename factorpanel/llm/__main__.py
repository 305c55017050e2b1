"""``python -m factorpanel.llm JOB FOLDER`` runs one of the corpus jobs."""

from factorpanel.cli import main
from factorpanel.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
