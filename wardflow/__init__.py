"""Wardflow: Spark pipelines that turn raw hospital encounter extracts into validated tables and operational KPIs."""
