"""CLI entry point for the corpus queries."""

from splitbook.cli import main
from splitbook.llm import queries

REPORTS = (
    queries.source_mix,
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.exact_top_matches,
    queries.bpe_checksums,
    queries.balanced_shards,
    queries.nearest_neighbours,
    queries.language_predictions,
    queries.url_verdicts,
)

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
