"""Batch jobs: each reads its backlog from a store and commits its result in a single step."""
