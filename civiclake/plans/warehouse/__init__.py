"""The bronze, silver and gold models, and the loads and merges that keep stored tables current."""
