"""End-to-end pipelines that run ingestion, silver, the quality gate and gold, or propagate corrections through them."""
