"""Table writers: plain result tables, idempotent per-batch sinks and merged count tables."""
