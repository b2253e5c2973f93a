"""Jobs that prepare text for training language models: deduplication, filtering, scoring,
tokenizing, archives and extraction."""
