"""Column expressions. Arguments are column names or SQL fragments; all expressions are evaluated in the JVM."""
