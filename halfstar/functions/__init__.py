"""Column expressions. All use Spark built-ins and are independent of the session time zone and ANSI mode."""
