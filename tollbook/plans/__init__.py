"""End-to-end pipelines that orchestrate loading, quality checks, publishing and retention."""
