"""Composed jobs: the model graph and the runnable reports and pipelines built on it."""
