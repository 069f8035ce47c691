"""Column expressions for request fields. All use Spark built-ins and run in the JVM."""
