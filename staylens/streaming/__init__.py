"""Structured Streaming versions of the counts, the top three and the text-log typing.

All streams read files as they arrive in a folder, keep their progress in a
checkpoint location (so a stopped stream resumes where it stopped, neither
losing nor repeating rows) and write their results as tables through
``foreachBatch``, where each micro-batch's write is idempotent.
"""
