"""Jobs that read from and write to storage: generating reports from input files and maintaining stored tables.

A report's output path must not already exist. Invalid input lines are quarantined under
``<output path>.rejects``; with ``strict`` they fail the job instead. Each job returns the data it wrote.
"""
