"""``python -m tillworks.llm <job> --data <folder>`` applies one operator to a whole corpus table."""

import sys

from tillworks.cli import run_jobs_cli
from tillworks.llm import reports

JOBS = (
    reports.document_languages,
    reports.document_quality,
    reports.document_rule_checks,
    reports.document_likelihoods,
    reports.document_duplicates,
    reports.document_secrets,
    reports.document_token_counts,
    reports.document_token_ids,
    reports.packed_sequences,
    reports.nearest_embeddings,
)

if __name__ == "__main__":
    sys.exit(
        run_jobs_cli({job.__name__: job for job in JOBS}, "python -m tillworks.llm")
    )
