"""Operators that turn raw documents into training data: scoring, filtering, deduplication, sharding and encoding."""
