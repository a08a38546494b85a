"""Column expressions. All use Spark built-in functions and work in any time zone, with or without ANSI mode."""
