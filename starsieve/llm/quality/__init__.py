"""Document quality scoring based on heuristic counts and perplexity."""
