"""Structured Streaming jobs over the bronze exports.

Each job reads a table as a file stream, keeps its state in a checkpoint under the
shared working folder and runs with ``availableNow`` (everything that has landed, in
micro-batches, then stop), so a stopped job restarted on the same checkpoint resumes
without loss or double counting.
"""
