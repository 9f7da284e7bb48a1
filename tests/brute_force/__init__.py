"""Row-by-row Python reference implementations of the jobs, sharing no logic with the library.

Each function named after a job takes the input directory and yields that job's expected rows.
"""
