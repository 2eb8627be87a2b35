"""Column functions that use only built-in expressions and are independent of the session time zone and ANSI mode."""
