"""The corpus jobs on the command line: ``python -m carequorum.llm JOB --data-dir FOLDER``."""

from carequorum.cli import run_jobs
from carequorum.llm import jobs

JOBS = (
    jobs.nearest_neighbours,
    jobs.quality_scores,
    jobs.token_counts,
    jobs.personal_data,
    jobs.near_duplicates,
    jobs.benchmark_contamination,
    jobs.packed_pieces,
    jobs.toxicity_scores,
    jobs.document_shards,
    jobs.page_texts,
)

if __name__ == "__main__":
    run_jobs("carequorum.llm", JOBS)
