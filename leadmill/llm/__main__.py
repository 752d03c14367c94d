"""Entry point for `python -m leadmill.llm JOB DATA_DIR`, which runs one job on a data directory."""

from leadmill.cli import main
from leadmill.llm import jobs

_JOB_FUNCTIONS = (
    jobs.document_grades,
    jobs.document_languages,
    jobs.documents_without_repeated_lines,
    jobs.documents_without_repeated_passages,
    jobs.simhash_groups,
    jobs.benchmark_contamination,
    jobs.pseudonymized_documents,
    jobs.encoded_documents,
    jobs.document_token_counts,
    jobs.nearest_embeddings,
    jobs.spelling_groups,
    jobs.benchmark_importance,
    jobs.document_toxicity,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in _JOB_FUNCTIONS})
