"""`python -m featureline.llm JOB ...` runs one of the corpus jobs."""

from featureline.cli import main
from featureline.llm import queries

JOBS = (
    queries.sentencepiece_round_trip,
    queries.simhash_groups,
    queries.document_fingerprints,
    queries.quality_verdicts,
    queries.quality_ablations,
    queries.source_mixture,
    queries.language_model_scores,
    queries.token_file_index,
    queries.url_verdicts,
    queries.secret_findings,
    queries.personal_data_spans,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
