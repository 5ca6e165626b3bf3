"""Column expressions shared by the jobs.

Each function takes column names or Spark SQL fragments and returns a ``Column`` made of built-in
expressions only. None depends on the session's time zone or ANSI mode.
"""
