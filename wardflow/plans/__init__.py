"""Pipelines that compose operators into the bronze, silver and gold layers, and the jobs that persist them."""
