"""Column expressions. All are built in, and give one result whatever the ANSI mode or time zone."""
