"""Batch jobs: each one validates, computes and publishes tables to a store."""
