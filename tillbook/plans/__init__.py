"""The bronze, silver and gold layers, and the refresh that builds them in order."""
