"""Column expressions that compile to built-in Spark functions and run entirely in the JVM."""
