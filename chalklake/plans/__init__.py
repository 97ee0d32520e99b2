"""Ready-made jobs. Each takes a session and a folder of input tables, and returns a DataFrame.

A job that stores layers also takes `root`, the lake's URI; without it, the job works in a temporary
lake inside the session's shared folder. The `sql` folder states, in DuckDB's SQL, what each job
with an exact result must return.
"""
