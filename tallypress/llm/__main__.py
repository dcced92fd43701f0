"""Run a corpus job: ``python -m tallypress.llm JOB --source FOLDER --output FOLDER``."""

from tallypress.cli import main
from tallypress.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.contamination_report,
        jobs.text_probabilities,
        jobs.toxicity_scores,
        jobs.document_languages,
        jobs.formatted_chats,
        jobs.file_licenses,
        jobs.near_copies,
        jobs.similar_embeddings,
        jobs.document_lengths,
        jobs.piece_digests,
    )
}

if __name__ == "__main__":
    main(offered=JOBS)
