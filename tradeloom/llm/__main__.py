"""Entry point for ``python -m tradeloom.llm`` and ``spark-submit``."""

from tradeloom.cli import main
from tradeloom.llm import queries

CORPUS_JOBS = {
    "duplicates": [
        queries.repeated_bytes,
        queries.repeated_passages,
        queries.simhash_groups,
    ],
    "filters": [
        queries.toxicity_scores,
        queries.quality_scores,
        queries.predicted_languages,
        queries.benchmark_leaks,
    ],
    "tokens": [queries.piece_round_trip, queries.token_file_round_trip],
    "search": [queries.nearest_embeddings],
}

if __name__ == "__main__":
    main(jobs_by_area=CORPUS_JOBS)
