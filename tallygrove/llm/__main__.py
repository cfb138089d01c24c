"""Run one corpus job from the command line."""

from tallygrove.cli import main
from tallygrove.llm import jobs

JOBS = [
    jobs.document_languages,
    jobs.without_boilerplate,
    jobs.near_duplicate_texts,
    jobs.near_duplicate_vectors,
    jobs.benchmark_overlaps,
    jobs.document_quality,
    jobs.url_verdicts,
    jobs.archive_pages,
    jobs.reply_ordered_chats,
    jobs.token_digests,
]

if __name__ == "__main__":
    main(jobs=JOBS)
