"""Column expressions shared by all jobs. They use only built-in SQL functions and run inside the JVM."""
