"""Reading raw feeds and reading/writing warehouse tables."""
