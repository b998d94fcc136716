"""Column expressions that use only built-in functions and therefore run inside the JVM."""
