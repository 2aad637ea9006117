"""Data sources and storage: source feeds, raw snapshot directories and warehouse tables."""
