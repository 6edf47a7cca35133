"""Table schemas and batch / stream readers."""
