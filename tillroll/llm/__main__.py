"""Command-line entry point for the corpus jobs: ``python -m tillroll.llm --help``."""

import sys

from tillroll.cli import main
from tillroll.llm.cotraining import quality_scores
from tillroll.llm.decontamination import contamination_report
from tillroll.llm.fertility import fertility_verdicts
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.packing import packed_pieces
from tillroll.llm.repeated_spans import deduplicated_texts
from tillroll.llm.secret_ledger import secret_report
from tillroll.llm.sharding import shard_manifest
from tillroll.llm.token_store import stored_token_checksums

JOBS = (
    quality_scores,
    fertility_verdicts,
    near_duplicate_groups,
    deduplicated_texts,
    contamination_report,
    secret_report,
    packed_pieces,
    shard_manifest,
    stored_token_checksums,
)

if __name__ == "__main__":
    sys.exit(main(commands=JOBS, about="Clean, deduplicate and lay out a text corpus."))
