"""Structured Streaming jobs.

Each job is a class constructed with an output directory. ``start(stream)`` starts the job or resumes
it from its checkpoint, and ``result()`` reads its output table.
"""
