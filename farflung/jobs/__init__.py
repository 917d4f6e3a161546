"""End-to-end jobs that read files and produce a report. :mod:`farflung.jobs.cli` runs them from the command line."""
