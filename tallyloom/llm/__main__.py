"""Entry point for `python -m tallyloom.llm`, which exposes the corpus jobs as subcommands."""

from tallyloom.cli import main
from tallyloom.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.document_quality,
        jobs.url_verdicts,
        jobs.exact_copies,
        jobs.near_copies,
        jobs.repeated_passages,
        jobs.token_round_trip,
        jobs.packed_pieces,
        jobs.stored_tokens,
        jobs.document_shards,
        jobs.archived_pages,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
