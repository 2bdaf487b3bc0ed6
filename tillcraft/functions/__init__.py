"""Column expressions shared by all jobs. None depends on the session's time zone or ANSI mode."""
