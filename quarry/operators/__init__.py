"""Reusable DataFrame operators: integrity checks, graph iterations, pairs."""
