"""DataFrame -> DataFrame operators: enrichment, triage, articles, feeds and reports."""
