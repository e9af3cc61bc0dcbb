"""The reports and jobs.

Each module holds DataFrame-level functions (tables in, report out) and
``run_*`` jobs that take a session and the folder of raw tables.
"""
