"""Structured Streaming jobs that update tables incrementally between daily runs.

Each job processes the files that have arrived since its last run, updates its tables and stops. Rerunning it on
the same warehouse resumes from its checkpoint. Watermarks are not used because changes can arrive weeks late and
must not be dropped.
"""
