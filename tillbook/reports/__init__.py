"""Read-only reconciliations, audits and summaries of the loaded documents."""
