"""Row-level column expressions for menu text, reactions and timestamps."""
