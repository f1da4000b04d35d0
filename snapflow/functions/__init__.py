"""Scalar rules. All use built-in Spark expressions, so they run entirely in the JVM."""
