"""Column expressions composed of built-in Spark functions that run entirely in the JVM."""
