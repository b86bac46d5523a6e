"""Ready-to-run reports and jobs.

Each takes a session and a source (a folder or a `Tables` bundle) and returns a DataFrame. Jobs
that write also take `output`; without it they write to a new folder under `spark.checkpoint.dir`.
"""
